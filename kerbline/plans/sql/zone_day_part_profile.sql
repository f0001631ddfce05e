WITH parts(starts, time_bucket) AS (
    VALUES
        (0, 'late_night_early_morning'), (6, 'morning_peak'), (10, 'daytime_offpeak'),
        (16, 'evening_peak'), (20, 'night')
), totals AS (
    SELECT cluster_id, time_bucket, starts, count(cis) AS violation_count, coalesce(sum(cis), 0)::DOUBLE AS total_cis
    FROM (SELECT cluster_id, parts.* FROM zone_ranking, parts)
    LEFT JOIN scored_records USING (cluster_id, time_bucket)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (starts),
    100 * round(1000 * total_cis) / sum(round(1000 * total_cis)) OVER (PARTITION BY cluster_id) AS cis_share_pct,
    row_number() OVER (PARTITION BY cluster_id ORDER BY total_cis DESC, starts) = 1 AS is_peak
FROM totals
