SELECT
    dominant_police_station AS police_station,
    cluster_id,
    (row_number() OVER (PARTITION BY dominant_police_station ORDER BY priority_rank))::INT AS stop_rank,
    priority_rank, centroid_lat AS lat, centroid_lon AS lon, epi, sample_location[:50] AS location
FROM described_zones
WHERE priority_tier = 'Critical'
QUALIFY stop_rank <= 10
