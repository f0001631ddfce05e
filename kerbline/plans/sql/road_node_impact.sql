WITH nearest AS (
    SELECT record_id, cis, min({
        'metres': 2 * 6371000 * asin(sqrt(
            pow(sin(radians(lat - latitude) / 2), 2)
            + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2)
        )),
        'id': node_id
    }) AS node
    FROM scored_records, road_nodes
    GROUP BY record_id, cis
)
SELECT
    node_id, degree, is_intersection,
    count(*) AS violation_count,
    sum(cis)::DOUBLE AS total_cis,
    floor(max(node.metres))::BIGINT AS max_distance_m
FROM nearest JOIN road_node_degrees ON node_id = node.id
GROUP BY ALL
