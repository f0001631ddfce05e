WITH areas AS (
    SELECT 'city' AS scope, 'all' AS area, count(*) AS n_zones, coalesce(sum(total_cis::DECIMAL(18, 3)), 0) AS cis
    FROM described_zones
    WHERE priority_tier = 'Critical' AND priority_rank <= 10
    UNION ALL
    SELECT 'station', police_station, count(*), sum(total_cis::DECIMAL(18, 3))
    FROM station_patrol_stops JOIN zone_metrics USING (cluster_id)
    GROUP BY police_station
)
SELECT
    scope, area, rate::INT AS rate, n_zones, cis::DOUBLE AS base_cis,
    round(cis * rate * 0.01)::BIGINT AS cis_reduction
FROM areas, range(20, 81) rates(rate)
