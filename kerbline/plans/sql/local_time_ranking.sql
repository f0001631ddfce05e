WITH local_ranking AS (
    WITH scored_records AS (
        SELECT
            cluster_id, grid_lat_idx, grid_lon_idx, vehicle_number,
            (created_at + INTERVAL 330 MINUTE)::DATE AS date,
            (severity * vehicle_weight * local.time_weight)::DECIMAL(18, 3) AS cis
        FROM scored_records JOIN traffic_weights local ON local.hour = hour(created_at + INTERVAL 330 MINUTE)
    ), zone_metrics AS (${zone_metrics})
    FROM (${zone_ranking})
), local_totals AS (
    SELECT cluster_id, sum((severity * vehicle_weight * local.time_weight)::DECIMAL(18, 3))::DOUBLE AS total_cis
    FROM scored_records JOIN traffic_weights local ON local.hour = hour(created_at + INTERVAL 330 MINUTE)
    GROUP BY cluster_id
)
SELECT
    cluster_id, total_cis, here.epi, here.priority_rank, here.priority_tier,
    utc.priority_rank AS utc_rank, utc.priority_tier AS utc_tier
FROM local_ranking here JOIN local_totals USING (cluster_id) LEFT JOIN zone_ranking utc USING (cluster_id)
