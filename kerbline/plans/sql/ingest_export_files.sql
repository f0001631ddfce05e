SELECT
    record_id,
    fields[2] AS created_datetime,
    fields[3] AS modified_datetime,
    if(isfinite(try_cast(fields[4] AS DOUBLE)), try_cast(fields[4] AS DOUBLE), NULL) AS latitude,
    if(isfinite(try_cast(fields[5] AS DOUBLE)), try_cast(fields[5] AS DOUBLE), NULL) AS longitude,
    fields[6] AS vehicle_number,
    fields[7] AS vehicle_type,
    fields[8] AS violation_type,
    fields[9] AS validation_status,
    fields[10] AS police_station,
    fields[11] AS location,
    fields[12] AS junction_name
FROM export_line_fields
WHERE record_id IS NOT NULL
