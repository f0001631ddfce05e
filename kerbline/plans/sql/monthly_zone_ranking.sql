WITH months AS (
    SELECT DISTINCT date_trunc('month', date)::DATE AS month_start FROM scored_records
), rankings AS (
    SELECT month_start, cluster_id, total_violations, total_cis, epi, priority_rank, priority_tier
    FROM months, LATERAL (
        WITH scored_records AS (FROM scored_records WHERE date_trunc('month', date) = month_start),
        zone_metrics AS (${zone_metrics})
        FROM (${zone_ranking}) JOIN zone_metrics USING (cluster_id)
    )
)
SELECT own.*, earlier.priority_rank AS previous_rank
FROM rankings own
LEFT JOIN rankings earlier
    ON earlier.cluster_id = own.cluster_id AND earlier.month_start + INTERVAL 1 MONTH = own.month_start
