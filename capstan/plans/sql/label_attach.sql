SELECT a.image_id, a.caption, a.cluster_id, n.cluster_label
FROM caption_clusters a
LEFT JOIN cluster_names n ON a.cluster_id = n.cluster_key::INTEGER
