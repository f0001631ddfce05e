SELECT
    hour::INT AS hour,
    CASE
        WHEN hour BETWEEN 7 AND 10 OR hour BETWEEN 17 AND 19 THEN 2.5
        WHEN hour BETWEEN 11 AND 16 THEN 1.8
        WHEN hour BETWEEN 20 AND 22 THEN 1.2
        ELSE 0.6
    END AS time_weight
FROM range(24) hours(hour)
