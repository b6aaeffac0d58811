SELECT cluster_id, count(*) AS rows FROM caption_clusters GROUP BY cluster_id
