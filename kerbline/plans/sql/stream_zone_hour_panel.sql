SELECT cluster_id, date + to_hours(hour) AS hour_start, police_station, total_cis, violation_count, dominant_vehicle
FROM zone_hour_panel
