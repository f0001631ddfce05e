SELECT
    police_station,
    count(*) AS total_violations,
    sum(cis)::DOUBLE AS total_cis,
    count(DISTINCT cluster_id) AS n_hotspot_zones,
    row_number() OVER (ORDER BY sum(cis) DESC, police_station) AS sort_rank
FROM scored_records
WHERE police_station IS NOT NULL
GROUP BY police_station
