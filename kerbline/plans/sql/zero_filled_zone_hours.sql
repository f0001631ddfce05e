WITH period AS (
    SELECT unnest(range(min(date)::TIMESTAMP, max(date) + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS starts
    FROM scored_records
), series AS (
    SELECT cluster_id, date, hour, count(cis) AS violation_count, coalesce(sum(cis), 0)::DOUBLE AS total_cis
    FROM (
        SELECT cluster_id, starts::DATE AS date, hour(starts)::INT AS hour
        FROM zone_ranking, period
        WHERE priority_tier = 'Critical'
    )
    LEFT JOIN scored_records USING (cluster_id, date, hour)
    GROUP BY ALL
)
SELECT *, lag(total_cis, 1, 0) OVER history AS prev_hour_cis, lag(total_cis, 24, 0) OVER history AS prev_day_cis
FROM series
WINDOW history AS (PARTITION BY cluster_id ORDER BY date, hour)
