SELECT
    (SELECT count(created_at) FROM timed_records) AS raw_rows,
    (SELECT count(*) FROM clean_violations) AS after_cleaning,
    (SELECT count(*) FROM scored_records) AS congestion_relevant_rows,
    (SELECT count(*) FROM scored_records) AS clustered_rows,
    (SELECT count(*) FROM zone_metrics) AS n_grid_cells_touched,
    (SELECT count(*) FROM zone_ranking) AS n_qualifying_hotspot_zones,
    (SELECT count(*) FROM intersection_tags WHERE is_intersection = 1) AS n_intersection_chokepoints,
    min(date)::VARCHAR AS date_range_start,
    max(date)::VARCHAR AS date_range_end,
    count(DISTINCT police_station) AS n_police_stations
FROM labelled_records
