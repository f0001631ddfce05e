SELECT
    coalesce(police_station, 'Unknown') AS police_station,
    count(*) AS n_records,
    count(*) FILTER (validation_status IS NULL) AS n_unreviewed,
    count(*) FILTER (reason = 'bad_time') AS n_bad_time,
    count(*) FILTER (reason = 'repeat') AS n_repeat,
    count(*) FILTER (reason = 'outside_box') AS n_outside_box,
    count(*) FILTER (reason = 'invalid_status') AS n_invalid_status,
    count(*) FILTER (reason = 'no_labels') AS n_no_labels,
    count(*) FILTER (reason = 'zero_score') AS n_zero_score,
    count(*) FILTER (reason IS NULL) AS n_scored,
    avg(if(hour(created_at) BETWEEN 8 AND 20, 0, 100)) FILTER (reason IS NULL) AS night_share_pct
FROM timed_records LEFT JOIN dropped_records USING (record_id)
GROUP BY 1
