SELECT DISTINCT caption_id, image_id, sentences.raw AS caption
FROM caption_records
