SELECT
    file_name,
    count(record_id) AS n_loaded,
    count(*) - count(record_id) AS n_quarantined,
    count(record_id) FILTER (
        isfinite(try_cast(fields[4] AS DOUBLE) + try_cast(fields[5] AS DOUBLE)) IS NOT TRUE
    ) AS n_no_position,
    min(record_id) AS first_record_id,
    max(record_id) AS last_record_id
FROM export_line_fields
GROUP BY file_name
