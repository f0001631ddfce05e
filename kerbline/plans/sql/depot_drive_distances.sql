WITH RECURSIVE network AS (
    SELECT node_id, lat, lon
    FROM road_nodes JOIN road_components USING (node_id)
    WHERE component_id = (
        SELECT component_id
        FROM scoped_road_nodes JOIN road_components USING (node_id)
        GROUP BY component_id
        ORDER BY count(*) DESC, component_id
        LIMIT 1
    )
), snapped AS (
    SELECT cluster_id, priority_rank, centroid_lat AS y, centroid_lon AS x, min((
        pow(sin(radians(lat - centroid_lat) / 2), 2)
            + cos(radians(centroid_lat)) * cos(radians(lat)) * pow(sin(radians(lon - centroid_lon) / 2), 2),
        node_id
    ))[2] AS node_id
    FROM zone_ranking JOIN zone_metrics USING (cluster_id) LEFT JOIN network ON true
    GROUP BY cluster_id, priority_rank, centroid_lat, centroid_lon
), reached(node_id, drive_m) USING KEY (node_id) AS (
    SELECT node_id, 0::DOUBLE FROM snapped WHERE priority_rank = 1
    UNION ALL
    SELECT dst, min(changed.drive_m + length_m)
    FROM reached changed
    JOIN road_edges ON src = changed.node_id AND length_m >= 0 AND NOT isnan(length_m)
    JOIN road_nodes known ON known.node_id = dst
    LEFT JOIN recurring.reached held ON held.node_id = dst
    WHERE held.drive_m IS NULL OR changed.drive_m + length_m < held.drive_m
    GROUP BY dst
)
SELECT
    zone.cluster_id,
    zone.node_id,
    floor(2 * 6371000 * asin(sqrt(
        pow(sin(radians(zone.y - depot.y) / 2), 2)
        + cos(radians(depot.y)) * cos(radians(zone.y)) * pow(sin(radians(zone.x - depot.x) / 2), 2)
    )))::BIGINT AS straight_m,
    drive_m
FROM snapped zone
JOIN snapped depot ON depot.priority_rank = 1
LEFT JOIN reached ON reached.node_id = zone.node_id
