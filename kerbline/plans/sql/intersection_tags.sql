WITH nearest AS (
    SELECT cluster_id, min((
        pow(sin(radians(lat - centroid_lat) / 2), 2)
            + cos(radians(centroid_lat)) * cos(radians(lat)) * pow(sin(radians(lon - centroid_lon) / 2), 2),
        node_id
    ))[2] AS node_id
    FROM zone_ranking JOIN zone_metrics USING (cluster_id) JOIN scoped_road_nodes ON priority_rank <= 50
    GROUP BY cluster_id
)
SELECT
    cluster_id, priority_rank, node_id, degree,
    coalesce(is_intersection, 0) AS is_intersection,
    'Real OSM Verification (Scoped BBox)' AS intersection_method
FROM zone_ranking LEFT JOIN nearest USING (cluster_id) LEFT JOIN road_node_degrees USING (node_id)
