SELECT
    coalesce(sum(total_violations), 0)::BIGINT AS n_records,
    count(*) AS n_cells,
    first(cluster_id ORDER BY total_violations DESC, cluster_id) AS top_cluster_id,
    max(total_violations) AS top_records,
    100 * top_records / n_records AS top_share_pct,
    top_share_pct < 2 AS under_limit
FROM zone_metrics
