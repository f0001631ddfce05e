SELECT
    priority_rank, cluster_id, priority_tier, epi, centroid_lat, centroid_lon, sample_location,
    dominant_police_station, total_violations, total_cis
FROM described_zones
WHERE priority_rank <= 20
