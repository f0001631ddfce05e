WITH observed AS (
    SELECT cluster_id, 'station' AS kind, police_station AS value FROM scored_records
    UNION ALL SELECT cluster_id, 'location', location FROM scored_records
    UNION ALL SELECT cluster_id, 'junction', junction_name FROM scored_records
    UNION ALL SELECT cluster_id, 'vehicle', vehicle_type FROM scored_records
    UNION ALL SELECT cluster_id, 'label', label FROM scored_records JOIN violation_labels USING (record_id)
), commonest AS (
    SELECT cluster_id, kind, value
    FROM observed
    WHERE value IS NOT NULL
    GROUP BY cluster_id, kind, value
    QUALIFY row_number() OVER (PARTITION BY cluster_id, kind ORDER BY count(*) DESC, value) = 1
)
SELECT
    cluster_id,
    coalesce(max(value) FILTER (kind = 'station'), 'Unknown') AS dominant_police_station,
    max(value) FILTER (kind = 'location') AS sample_location,
    coalesce(max(value) FILTER (kind = 'junction'), 'No Junction') AS sample_junction,
    coalesce(max(value) FILTER (kind = 'label'), 'Unknown') AS dominant_violation_type,
    coalesce(max(value) FILTER (kind = 'vehicle'), 'Unknown') AS dominant_vehicle_type
FROM commonest
GROUP BY cluster_id
