SELECT
    cluster_id,
    (grid_lat_idx + 0.5) * (150 / 111000) AS centroid_lat,
    (grid_lon_idx + 0.5) * (150 / (111000 * cos(radians(13)))) AS centroid_lon,
    count(*) AS total_violations,
    sum(cis)::DOUBLE AS total_cis,
    avg(cis) AS mean_cis,
    max(cis)::DOUBLE AS max_cis,
    count(DISTINCT date) AS n_days_active,
    count(DISTINCT vehicle_number) AS n_unique_vehicles,
    total_violations / n_days_active AS violations_per_active_day
FROM scored_records
GROUP BY cluster_id, grid_lat_idx, grid_lon_idx
