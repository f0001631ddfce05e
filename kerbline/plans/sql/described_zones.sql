SELECT * FROM zone_ranking JOIN zone_metrics USING (cluster_id) JOIN zone_dominant_values USING (cluster_id)
