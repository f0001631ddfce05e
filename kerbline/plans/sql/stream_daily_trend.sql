SELECT date::DATE AS date, total_cis, violation_count FROM daily_trend
