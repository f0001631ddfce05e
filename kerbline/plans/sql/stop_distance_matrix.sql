SELECT
    police_station,
    a.cluster_id AS src_cluster_id,
    b.cluster_id AS dst_cluster_id,
    floor(2 * 6371000 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    )))::BIGINT AS metres
FROM station_patrol_stops a JOIN station_patrol_stops b USING (police_station)
