WITH ids AS (SELECT DISTINCT caption_id, sentences.token_ids AS t FROM caption_records
             WHERE sentences.token_ids IS NOT NULL),
     body AS (SELECT caption_id, len(t) AS c,
                     list_concat([49406::BIGINT], t[1:75], [49407::BIGINT]) AS head FROM ids)
SELECT caption_id, c::INTEGER AS content_tokens,
       list_concat(head, list_transform(range(77 - len(head)), lambda x: 49407::BIGINT)) AS input_ids,
       list_concat(list_transform(range(len(head)), lambda x: 1),
                   list_transform(range(77 - len(head)), lambda x: 0)) AS attention_mask
FROM body
