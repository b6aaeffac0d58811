WITH images AS (
  SELECT 'caption_records' AS source, image_id, caption_id, image.bytes AS bytes FROM caption_records
  UNION ALL
  SELECT 'caption_lists', image_id, caption_id, image.bytes FROM caption_lists
  UNION ALL
  SELECT 'caption_reuploads', image_id, caption_id, image.bytes FROM caption_reuploads),
per_image AS (
  SELECT sha256(bytes) AS content_hash, source, image_id,
         octet_length(bytes) AS byte_length, count(DISTINCT caption_id) AS captions
  FROM images WHERE bytes IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY content_hash) AS images FROM per_image)
WHERE images > 1
