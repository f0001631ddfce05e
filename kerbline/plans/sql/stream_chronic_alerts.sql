SELECT vehicle_number, record_id, created_at, cluster_id, (sum(cis) OVER arrival)::DOUBLE AS cis_at_alert
FROM scored_records
WHERE vehicle_number IS NOT NULL
WINDOW arrival AS (PARTITION BY vehicle_number ORDER BY record_id)
QUALIFY row_number() OVER arrival = 3
