WITH scope AS (
    SELECT min(centroid_lat) AS south, max(centroid_lat) AS north, min(centroid_lon) AS west, max(centroid_lon) AS east
    FROM zone_ranking JOIN zone_metrics USING (cluster_id)
    WHERE priority_rank <= 50
)
SELECT node_id, lat, lon
FROM road_nodes
JOIN scope ON lat BETWEEN south - 0.005 AND north + 0.005 AND lon BETWEEN west - 0.005 AND east + 0.005
