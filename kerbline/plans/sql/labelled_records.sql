-- Clean records that have a label, with their score as an exact decimal, which may be 0.
WITH worst AS (
    SELECT record_id, max(coalesce(severity, 0)) AS severity
    FROM violation_labels LEFT JOIN offence_severities ON offence = label
    GROUP BY record_id
)
SELECT
    clean_violations.*,
    severity,
    coalesce(footprint_weight, 1.5) AS vehicle_weight,
    time_weight::DOUBLE AS time_weight,
    (severity * vehicle_weight * time_weight)::DECIMAL(18, 3) AS cis
FROM clean_violations
JOIN worst USING (record_id)
JOIN traffic_weights USING (hour)
LEFT JOIN vehicle_weights USING (vehicle_type)
