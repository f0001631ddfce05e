SELECT
    date,
    count(*) FILTER (is_old) AS old_violation_count,
    sum(if(is_old, cis, 0))::DOUBLE AS old_total_cis,
    count(*) FILTER (NOT is_old) AS violation_count,
    sum(if(is_old, 0, cis))::DOUBLE AS total_cis,
    violation_count != old_violation_count OR total_cis != old_total_cis AS is_restated
FROM (SELECT date, cis, true AS is_old FROM scored_records UNION ALL SELECT date, cis, false FROM rescored_records)
GROUP BY date
