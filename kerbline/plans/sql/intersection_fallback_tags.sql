SELECT
    cluster_id, priority_rank,
    (priority_rank <= 10)::INT AS is_intersection,
    'Heuristic Proxy (Top 10 EPI Zones)' AS intersection_method
FROM zone_ranking
