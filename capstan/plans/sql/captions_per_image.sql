WITH c AS (SELECT DISTINCT caption_id, image_id FROM caption_records)
SELECT image_id, count(*) AS captions,
       count(*) / (SELECT count(*) FROM c)::DOUBLE AS share
FROM c GROUP BY image_id
