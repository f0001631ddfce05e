SELECT hour, round(coalesce(sum(cis), 0))::BIGINT AS total_cis, hour NOT BETWEEN 8 AND 20 AS is_night
FROM traffic_weights LEFT JOIN scored_records USING (hour)
GROUP BY hour
