WITH hours AS (
    SELECT cluster_id AS cell, date + to_hours(hour) AS starts, sum(total_cis::DECIMAL(18, 3))::DOUBLE AS cis
    FROM zone_hour_panel
    GROUP BY ALL
)
SELECT
    cluster_id, date, hour, police_station, total_cis,
    coalesce(hour_before.cis, 0) AS prev_hour_cis,
    coalesce(day_before.cis, 0) AS prev_day_cis
FROM zone_hour_panel
LEFT JOIN hours hour_before ON hour_before.cell = cluster_id AND hour_before.starts = date + to_hours(hour - 1)
LEFT JOIN hours day_before ON day_before.cell = cluster_id AND day_before.starts = date + to_hours(hour - 24)
