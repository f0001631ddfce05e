WITH violations AS (FROM violations UNION ALL BY NAME FROM violation_updates)
SELECT
    record_id, update_id, created_datetime, modified_datetime, latitude, longitude, vehicle_number,
    vehicle_type, violation_type, validation_status, police_station, location, junction_name
FROM (${timed_records})
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY modified_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1
