WITH per_id AS (SELECT DISTINCT caption_id, embedding FROM caption_vectors),
     lens AS (SELECT len(embedding) AS n, count(*) AS ids FROM per_id WHERE embedding IS NOT NULL GROUP BY 1),
     common AS (SELECT n FROM lens ORDER BY ids DESC, n DESC LIMIT 1),
     usable AS (SELECT caption_id, embedding FROM per_id
                WHERE embedding IS NOT NULL AND len(embedding) = (SELECT n FROM common)),
     cent AS (SELECT (row_number() OVER (ORDER BY caption_id) - 1)::INTEGER AS cluster_id, embedding AS c
             FROM (SELECT * FROM usable ORDER BY caption_id LIMIT 50)),
     dist AS (SELECT u.caption_id, u.embedding, ce.cluster_id,
                     list_sum(list_transform(range(1, len(u.embedding) + 1),
                              lambda i: (u.embedding[i]::DOUBLE - ce.c[i]::DOUBLE) * (u.embedding[i]::DOUBLE - ce.c[i]::DOUBLE))) AS distance
              FROM usable u CROSS JOIN cent ce),
     assigned AS (SELECT caption_id, embedding, cluster_id, distance FROM (
                    SELECT *, row_number() OVER (PARTITION BY caption_id ORDER BY distance, cluster_id) AS rn FROM dist)
                  WHERE rn = 1)
SELECT count(*) AS vectors, count(DISTINCT cluster_id)::INTEGER AS clusters_used,
       sum(distance) AS total_cost
FROM assigned
