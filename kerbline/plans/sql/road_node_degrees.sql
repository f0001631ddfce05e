SELECT *, out_degree + in_degree AS degree, (out_degree + in_degree > 2)::INT AS is_intersection
FROM (
    SELECT
        node_id,
        (SELECT count(*) FROM road_edges WHERE src = node_id) AS out_degree,
        (SELECT count(*) FROM road_edges WHERE dst = node_id) AS in_degree
    FROM road_nodes
)
