SELECT vehicle_type, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, vehicle_type) AS sort_rank
FROM scored_records
WHERE vehicle_type IS NOT NULL
GROUP BY vehicle_type
