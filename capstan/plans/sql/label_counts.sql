WITH labelled AS (
  SELECT n.cluster_label, count(*) AS rows
  FROM caption_clusters a JOIN cluster_names n ON a.cluster_id = n.cluster_key::INTEGER
  GROUP BY n.cluster_label)
SELECT cluster_label, rows,
       row_number() OVER (ORDER BY rows DESC, cluster_label ASC)::INTEGER AS rank
FROM labelled
