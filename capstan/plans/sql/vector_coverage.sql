WITH per_id AS (SELECT caption_id, any_value(embedding) AS embedding FROM caption_vectors GROUP BY caption_id),
     lens AS (SELECT len(embedding) AS n, count(*) AS ids FROM per_id WHERE embedding IS NOT NULL GROUP BY 1),
     common AS (SELECT n FROM lens ORDER BY ids DESC, n DESC LIMIT 1),
     corpus AS (SELECT DISTINCT caption_id FROM caption_records),
     joined AS (SELECT c.caption_id AS in_corpus, v.caption_id AS in_vectors, v.embedding
                FROM corpus c FULL OUTER JOIN per_id v ON c.caption_id = v.caption_id)
SELECT CASE WHEN in_corpus IS NULL THEN 'no_caption'
            WHEN in_vectors IS NULL THEN 'no_vector'
            WHEN embedding IS NULL THEN 'null_vector'
            WHEN len(embedding) <> (SELECT n FROM common) THEN 'wrong_length'
            ELSE 'usable' END AS status,
       count(*) AS captions
FROM joined GROUP BY 1
