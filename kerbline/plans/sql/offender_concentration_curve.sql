SELECT
    x,
    if(x = 100, 100, coalesce(round_even(10000 * sum(cis) FILTER (place_pct <= x) / sum(cis), 0) / 100, 0)) AS y
FROM (VALUES (0), (1), (5), (10), (20), (50), (100)) points(x)
LEFT JOIN ranked_vehicles ON true
GROUP BY x
