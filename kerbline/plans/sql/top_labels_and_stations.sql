SELECT 'labels' AS chart, sort_rank, violation_type AS label, count AS amount
FROM violation_breakdown
WHERE sort_rank <= 8
UNION ALL
SELECT 'stations', sort_rank, police_station, round(total_cis)::BIGINT FROM station_summary WHERE sort_rank <= 10
