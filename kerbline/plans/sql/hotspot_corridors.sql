WITH RECURSIVE members AS (
    SELECT cluster_id, priority_rank, grid_lat_idx, grid_lon_idx, sum(cis) AS cis
    FROM zone_ranking JOIN scored_records USING (cluster_id)
    WHERE priority_tier IN ('Critical', 'High')
    GROUP BY ALL
), touching AS (
    SELECT a.cluster_id AS here, b.cluster_id AS there
    FROM members a
    JOIN members b ON abs(a.grid_lat_idx - b.grid_lat_idx) <= 1 AND abs(a.grid_lon_idx - b.grid_lon_idx) <= 1
), reach(origin, reached) AS (
    SELECT cluster_id, cluster_id FROM members
    UNION
    SELECT origin, there FROM reach JOIN touching ON here = reached
)
SELECT
    own.cluster_id,
    own.priority_rank,
    arg_min(other.cluster_id, other.priority_rank) AS corridor_id,
    count(*) AS corridor_zones,
    sum(other.cis)::DOUBLE AS corridor_cis
FROM reach JOIN members own ON own.cluster_id = origin JOIN members other ON other.cluster_id = reached
GROUP BY ALL
