WITH refreshed AS (
    WITH scored_records AS (FROM rescored_records),
    zone_metrics AS (${zone_metrics})
    SELECT cluster_id, total_violations, total_cis, max_cis, n_unique_vehicles, epi, priority_rank, priority_tier
    FROM (${zone_ranking}) JOIN zone_metrics USING (cluster_id)
)
SELECT *
FROM refreshed
FULL JOIN (SELECT cluster_id, priority_rank AS old_rank, priority_tier AS old_tier FROM zone_ranking) USING (cluster_id)
