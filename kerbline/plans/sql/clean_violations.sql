SELECT
    record_id, created_at, modified_at, latitude, longitude, vehicle_number, vehicle_type,
    violation_type, validation_status, police_station, location, junction_name,
    created_at::DATE AS date,
    hour(created_at)::INT AS hour,
    month(created_at)::INT AS month,
    (isodow(created_at) - 1)::INT AS dow,
    (isodow(created_at) >= 6)::INT AS is_weekend,
    CASE
        WHEN hour(created_at) <= 5 THEN 'late_night_early_morning'
        WHEN hour(created_at) <= 9 THEN 'morning_peak'
        WHEN hour(created_at) <= 15 THEN 'daytime_offpeak'
        WHEN hour(created_at) <= 19 THEN 'evening_peak'
        ELSE 'night'
    END AS time_bucket
FROM timed_records
WHERE created_at IS NOT NULL
    AND record_id = first_record_id
    AND in_box
    AND coalesce(validation_status NOT IN ('rejected', 'duplicate'), true)
