SELECT
    cluster_id, date, hour, police_station,
    round(sin(2 * pi() * hour / 24), 9) + 0 AS hour_sin,
    round(cos(2 * pi() * hour / 24), 9) + 0 AS hour_cos,
    round(sin(2 * pi() * dow / 7), 9) + 0 AS dow_sin,
    round(cos(2 * pi() * dow / 7), 9) + 0 AS dow_cos,
    is_weekend,
    lag(total_cis, 1, 0) OVER history AS lag_1h_cis,
    lag(total_cis, 24, 0) OVER history AS lag_24h_cis,
    (month(date) IN (4, 5, 9, 10, 11))::INT AS is_monsoon,
    stations.code AS police_station_enc,
    vehicles.code AS vehicle_type_enc,
    cells.code AS cluster_id_enc,
    total_cis
FROM zone_hour_panel
JOIN category_codes stations ON stations.encoder = 'police_station' AND stations.category = police_station
JOIN category_codes vehicles ON vehicles.encoder = 'dominant_vehicle' AND vehicles.category = dominant_vehicle
JOIN category_codes cells ON cells.encoder = 'cluster_id' AND cells.category = cluster_id
WINDOW history AS (PARTITION BY cluster_id ORDER BY date, hour, police_station)
