SELECT encoder, category, (row_number() OVER (PARTITION BY encoder ORDER BY category) - 1)::INT AS code
FROM (
    SELECT 'police_station' AS encoder, police_station AS category FROM zone_hour_panel
    UNION SELECT 'dominant_vehicle', dominant_vehicle FROM zone_hour_panel
    UNION SELECT 'cluster_id', cluster_id FROM zone_hour_panel
)
