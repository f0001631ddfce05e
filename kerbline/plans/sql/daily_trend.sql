SELECT date::VARCHAR AS date, sum(cis)::DOUBLE AS total_cis, count(*) AS violation_count
FROM scored_records
GROUP BY ALL
