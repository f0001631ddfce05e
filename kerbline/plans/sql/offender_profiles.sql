SELECT
    vehicle_number,
    sum(n)::BIGINT AS n_violations,
    sum(cis)::DOUBLE AS total_cis,
    list(location ORDER BY first_id)[:5] AS zones_hit
FROM (
    SELECT vehicle_number, location, count(*) AS n, sum(cis) AS cis, min(record_id) AS first_id
    FROM scored_records
    WHERE vehicle_number IS NOT NULL
    GROUP BY ALL
)
GROUP BY vehicle_number
