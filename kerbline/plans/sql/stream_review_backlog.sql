SELECT
    coalesce(police_station, 'Unknown') AS police_station,
    coalesce(validation_status, 'unreviewed') AS validation_status,
    count(*) AS n_records,
    count(update_id) AS n_updated
FROM merge_violation_updates
GROUP BY 1, 2
