WITH numbered AS (
    SELECT
        cluster_id, date, hour, police_station,
        row_number() OVER (ORDER BY date, hour, cluster_id, police_station) - 1 AS row_no
    FROM zone_hour_panel
), folds AS (
    SELECT fold::INT AS test_fold, n - (5 - fold) * (n // 6) AS starts, n - (4 - fold) * (n // 6) AS ends
    FROM (SELECT count(*) AS n FROM zone_hour_panel), range(5) folds(fold)
)
SELECT numbered.*, test_fold FROM numbered LEFT JOIN folds ON row_no >= starts AND row_no < ends
