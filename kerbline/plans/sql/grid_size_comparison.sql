WITH sizes(cell_size_m) AS (
    VALUES (75), (150), (300), (600)
), cells AS (
    SELECT cell_size_m, count(*) AS n, sum(cis) AS cis, count(*) >= 10 AND count(DISTINCT date) >= 3 AS is_hotspot
    FROM scored_records, sizes
    GROUP BY
        cell_size_m,
        trunc(latitude / (cell_size_m / 111000)),
        trunc(longitude / (cell_size_m / (111000 * cos(radians(13)))))
)
SELECT
    cell_size_m,
    count(n) AS n_cells,
    count(*) FILTER (is_hotspot) AS n_hotspot_zones,
    100 * sum(if(is_hotspot, 1000 * cis, 0)) / sum(1000 * cis) AS hotspot_cis_share_pct,
    100 * max(n) / sum(n) AS top_share_pct
FROM sizes LEFT JOIN cells USING (cell_size_m)
GROUP BY cell_size_m
