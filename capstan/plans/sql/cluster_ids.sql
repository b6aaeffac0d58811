SELECT row_number() OVER (ORDER BY cluster_id)::INTEGER AS position, cluster_id
FROM (SELECT DISTINCT cluster_id FROM caption_clusters)
