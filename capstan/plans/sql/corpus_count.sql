WITH nested AS (SELECT DISTINCT caption_id, image_id, sentences.raw AS caption FROM caption_records),
     listed AS (SELECT DISTINCT caption_id, image_id, sentences_raw[1] AS caption FROM caption_lists)
SELECT 'nested' AS layout,
       (SELECT count(*) FROM caption_records) AS stored_rows,
       count(*) AS captions, count(DISTINCT image_id) AS images,
       count(*) FILTER (WHERE caption IS NULL) AS null_captions
FROM nested
UNION ALL
SELECT 'list', (SELECT count(*) FROM caption_lists), count(*), count(DISTINCT image_id),
       count(*) FILTER (WHERE caption IS NULL)
FROM listed
