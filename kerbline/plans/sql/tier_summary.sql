SELECT
    priority_tier,
    count(cluster_id) AS n_zones,
    count(*) FILTER (is_intersection = 1) AS n_intersections,
    min(epi) AS min_epi,
    max(epi) AS max_epi
FROM (VALUES ('Critical'), ('High'), ('Medium'), ('Low')) tiers(priority_tier)
LEFT JOIN hotspot_zones_export USING (priority_tier)
GROUP BY priority_tier
