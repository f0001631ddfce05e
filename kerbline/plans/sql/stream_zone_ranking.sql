SELECT cluster_id, total_violations, total_cis, max_cis, n_days_active, epi, priority_rank, priority_tier
FROM zone_ranking JOIN zone_metrics USING (cluster_id)
