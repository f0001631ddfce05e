SELECT
    cluster_id, priority_rank, regexp_extract(sample_location, '^[^,]*(,[^,]*)?') AS short_location,
    priority_tier, epi, total_violations, is_intersection
FROM hotspot_zones_export
WHERE priority_rank <= 200
