WITH visits AS (
    SELECT cluster_id, vehicle_number, sum(cis) AS cis
    FROM scored_records
    WHERE vehicle_number IN (SELECT vehicle_number FROM offender_profiles WHERE n_violations >= 3)
    GROUP BY ALL
)
SELECT
    cluster_id, priority_rank, total_cis,
    count(vehicle_number) AS n_chronic_vehicles,
    coalesce(sum(cis), 0)::DOUBLE AS chronic_cis,
    100 * round(1000 * chronic_cis) / round(1000 * total_cis) AS chronic_share_pct,
    first(vehicle_number ORDER BY cis DESC, vehicle_number) AS top_chronic_vehicle
FROM zone_ranking JOIN zone_metrics USING (cluster_id) LEFT JOIN visits USING (cluster_id)
GROUP BY cluster_id, priority_rank, total_cis
