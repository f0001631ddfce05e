SELECT record_id, created_at, vehicle_number, police_station, cluster_id, cis FROM score_violations
