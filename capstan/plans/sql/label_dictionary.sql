SELECT cluster_key::INTEGER AS cluster_id, cluster_label FROM cluster_names
