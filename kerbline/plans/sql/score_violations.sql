SELECT
    record_id, created_at, date, hour, vehicle_number, police_station, severity, vehicle_weight,
    time_weight, cis::DOUBLE AS cis, grid_lat_idx, grid_lon_idx, cluster_id
FROM scored_records
