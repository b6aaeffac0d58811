WITH per_id AS (SELECT caption_id, any_value(embedding) AS embedding, count(*) AS copies
                FROM caption_vectors GROUP BY caption_id),
     lens AS (SELECT len(embedding) AS n, count(*) AS ids FROM per_id WHERE embedding IS NOT NULL GROUP BY 1)
SELECT sum(copies)::BIGINT AS stored_rows, count(*) AS distinct_ids,
       count(*) FILTER (WHERE embedding IS NULL) AS null_vectors,
       min(len(embedding))::INTEGER AS min_length, max(len(embedding))::INTEGER AS max_length,
       (SELECT n FROM lens ORDER BY ids DESC, n DESC LIMIT 1)::INTEGER AS common_length
FROM per_id
