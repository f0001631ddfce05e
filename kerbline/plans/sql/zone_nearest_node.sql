WITH nearest AS (
    SELECT cluster_id, min({
        'metres': 2 * 6371000 * asin(sqrt(
            pow(sin(radians(lat - centroid_lat) / 2), 2)
            + cos(radians(centroid_lat)) * cos(radians(lat)) * pow(sin(radians(lon - centroid_lon) / 2), 2)
        )),
        'id': node_id
    }) AS node
    FROM zone_ranking JOIN zone_metrics USING (cluster_id) LEFT JOIN road_nodes ON true
    GROUP BY cluster_id
)
SELECT
    cluster_id, node_id, floor(node.metres)::BIGINT AS distance_m, degree,
    coalesce(is_intersection, 0) AS is_intersection
FROM nearest LEFT JOIN road_node_degrees ON node_id = node.id
