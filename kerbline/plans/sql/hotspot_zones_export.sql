SELECT
    cluster_id, priority_rank, priority_tier, epi, centroid_lat, centroid_lon, sample_location,
    sample_junction, dominant_police_station, total_violations, total_cis, mean_cis, max_cis, n_days_active,
    n_unique_vehicles, violations_per_active_day, dominant_violation_type, dominant_vehicle_type, is_intersection
FROM described_zones JOIN intersection_tags USING (cluster_id, priority_rank)
