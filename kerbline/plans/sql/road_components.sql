-- Every node keeps taking the lowest label among its neighbours until none changes.
WITH RECURSIVE links AS (
    SELECT src AS here, dst AS there FROM road_edges UNION SELECT dst, src FROM road_edges
), labels(node_id, component_id) USING KEY (node_id) AS (
    SELECT node_id, node_id FROM road_nodes
    UNION ALL
    SELECT there, min(changed.component_id)
    FROM labels changed
    JOIN links ON here = changed.node_id
    JOIN recurring.labels held ON held.node_id = there AND changed.component_id < held.component_id
    GROUP BY there
)
SELECT node_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
