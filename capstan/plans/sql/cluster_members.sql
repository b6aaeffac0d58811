SELECT image_id, caption, cluster_id FROM caption_clusters WHERE cluster_id = 0
