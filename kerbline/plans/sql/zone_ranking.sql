WITH scaled AS (
    SELECT
        cluster_id,
        100 * (volume - min(volume) OVER ()) / (max(volume) OVER () - min(volume) OVER () + 1e-9) AS score_volume,
        100 * (daily - min(daily) OVER ()) / (max(daily) OVER () - min(daily) OVER () + 1e-9) AS score_persistence,
        100 * (worst - min(worst) OVER ()) / (max(worst) OVER () - min(worst) OVER () + 1e-9) AS score_severity
    FROM (
        SELECT cluster_id, total_cis AS volume, violations_per_active_day AS daily, max_cis AS worst
        FROM zone_metrics
        WHERE total_violations >= 10 AND n_days_active >= 3
    )
), indexed AS (
    SELECT *, round_even((0.5 * score_volume + 0.3 * score_persistence + 0.2 * score_severity) * 100, 0) / 100 AS epi
    FROM scaled
)
SELECT
    *,
    row_number() OVER (ORDER BY epi DESC, cluster_id) AS priority_rank,
    CASE
        WHEN 10 * priority_rank <= count(*) OVER () THEN 'Critical'
        WHEN 10 * priority_rank <= 3 * count(*) OVER () THEN 'High'
        WHEN 10 * priority_rank <= 6 * count(*) OVER () THEN 'Medium'
        ELSE 'Low'
    END AS priority_tier
FROM indexed
