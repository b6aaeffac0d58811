WITH sizes AS (SELECT cluster_id, count(*) AS rows FROM caption_clusters GROUP BY cluster_id),
     dict AS (SELECT cluster_key::INTEGER AS cluster_id, cluster_label,
                     count(*) OVER (PARTITION BY cluster_label) > 1 AS shared
              FROM cluster_names)
SELECT coalesce(s.cluster_id, d.cluster_id) AS cluster_id,
       coalesce(s.rows, 0) AS rows, d.cluster_label,
       CASE WHEN s.rows IS NOT NULL AND d.cluster_label IS NOT NULL THEN 'labelled'
            WHEN s.rows IS NOT NULL THEN 'unlabelled' ELSE 'unused' END AS status,
       coalesce(d.shared, false) AS shared
FROM sizes s FULL OUTER JOIN dict d ON s.cluster_id = d.cluster_id
