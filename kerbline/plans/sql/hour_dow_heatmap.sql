SELECT dow::INT AS dow, hour::INT AS hour, coalesce(sum(cis), 0)::DOUBLE AS total_cis
FROM (SELECT slot // 24 AS dow, slot % 24 AS hour FROM range(168) week(slot))
LEFT JOIN scored_records USING (dow, hour)
GROUP BY ALL
