WITH c AS (SELECT DISTINCT caption_id, image_id, sentences.raw AS caption FROM caption_records)
SELECT caption_id, image_id, caption
FROM c
ORDER BY md5('42:' || caption_id::VARCHAR), caption_id
LIMIT 50000
