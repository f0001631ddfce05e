SELECT
    cluster_id, date, hour, police_station, dow, is_weekend,
    sum(cis)::DOUBLE AS total_cis,
    sum(n)::BIGINT AS violation_count,
    coalesce(any_value(vehicle_type ORDER BY n DESC, vehicle_type), 'OTHERS') AS dominant_vehicle
FROM (
    SELECT cluster_id, date, hour, police_station, dow, is_weekend, vehicle_type, count(*) AS n, sum(cis) AS cis
    FROM scored_records
    WHERE police_station IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
