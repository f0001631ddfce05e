WITH periods AS (
    SELECT *, date > max(date) OVER () - 28 AS held_out FROM scored_records
), past_ranking AS (
    WITH scored_records AS (FROM periods WHERE NOT held_out),
    zone_metrics AS (${zone_metrics})
    FROM (${zone_ranking})
), tiered AS (
    SELECT cluster_id, held_out, cis, coalesce(priority_tier, 'Unranked') AS priority_tier
    FROM periods LEFT JOIN past_ranking USING (cluster_id)
)
SELECT
    priority_tier,
    count(DISTINCT cluster_id) AS n_cells,
    count(DISTINCT cluster_id) FILTER (held_out) AS n_active_cells,
    count(*) FILTER (held_out) AS holdout_violations,
    coalesce(sum(cis) FILTER (held_out), 0)::DOUBLE AS holdout_cis,
    100 * round(1000 * holdout_cis) / (SELECT sum(1000 * cis) FROM periods WHERE held_out) AS holdout_share_pct
FROM (VALUES ('Critical'), ('High'), ('Medium'), ('Low'), ('Unranked')) tiers(priority_tier)
LEFT JOIN tiered USING (priority_tier)
GROUP BY priority_tier
