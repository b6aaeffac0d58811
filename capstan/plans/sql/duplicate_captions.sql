WITH captions AS (
  SELECT DISTINCT 'nested' AS source, caption_id, image_id, sentences.raw AS caption FROM caption_records
  UNION ALL
  SELECT DISTINCT 'list', caption_id, image_id, sentences_raw[1] FROM caption_lists
  UNION ALL
  SELECT DISTINCT 'reuploads', caption_id, image_id, sentences.raw FROM caption_reuploads),
texts AS (
  SELECT 'exact' AS match, caption AS text, * FROM captions WHERE caption IS NOT NULL
  UNION ALL
  SELECT 'folded', trim(regexp_replace(lower(caption), '[\x09-\x0D\x20]+', ' ', 'g'), ' '), *
  FROM captions WHERE caption IS NOT NULL)
SELECT match, text, count(*) AS captions, count(DISTINCT (source, image_id)) AS images,
       count(DISTINCT caption) AS variants
FROM texts GROUP BY match, text HAVING count(*) > 1
