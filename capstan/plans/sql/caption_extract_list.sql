SELECT DISTINCT caption_id, image_id, sentences_raw[1] AS caption
FROM caption_lists
