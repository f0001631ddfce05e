WITH vehicles AS (
    SELECT
        police_station,
        count(*) AS n,
        sum(cis) AS cis,
        100 * row_number() OVER (PARTITION BY police_station ORDER BY sum(cis) DESC)
            / count(*) OVER (PARTITION BY police_station) AS place_pct
    FROM scored_records
    WHERE police_station IS NOT NULL AND vehicle_number IS NOT NULL
    GROUP BY police_station, vehicle_number
)
SELECT
    police_station,
    count(*) AS n_vehicles,
    round_even(10000 * sum(if(place_pct <= 1, cis, 0)) / sum(cis), 0) / 100 AS top_1_pct_cis_share,
    round_even(10000 * sum(if(place_pct <= 5, cis, 0)) / sum(cis), 0) / 100 AS top_5_pct_cis_share,
    round_even(10000 * sum(if(place_pct <= 10, cis, 0)) / sum(cis), 0) / 100 AS top_10_pct_cis_share,
    round_even(10000 * sum(if(place_pct <= 20, cis, 0)) / sum(cis), 0) / 100 AS top_20_pct_cis_share,
    count(*) FILTER (n >= 3) AS chronic_count,
    round_even(10000 * sum(if(n >= 3, cis, 0)) / sum(cis), 0) / 100 AS chronic_cis_share_pct
FROM vehicles
GROUP BY police_station
