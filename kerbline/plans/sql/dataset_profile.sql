SELECT
    (SELECT count(*) FROM clean_violations) AS after_cleaning,
    count(*) FILTER (cis > 0) AS congestion_relevant_rows,
    min(date)::VARCHAR AS date_range_start,
    max(date)::VARCHAR AS date_range_end,
    count(DISTINCT police_station) AS n_police_stations
FROM labelled_records
