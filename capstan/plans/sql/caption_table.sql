SELECT DISTINCT 'nested' AS layout, caption_id, image_id, sentences.raw AS caption
FROM caption_records
UNION ALL
SELECT DISTINCT 'list' AS layout, caption_id, image_id, sentences_raw[1] AS caption
FROM caption_lists
