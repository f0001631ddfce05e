WITH zones AS (
    SELECT cluster_id, (
        SELECT make_timestamp(min(epoch_us(arrived_at)))::DATE
        FROM patrol_visits WHERE cluster_id = z.cluster_id AND arrived_at <= left_at
    ) AS own_start
    FROM zone_ranking z
), starts AS (
    SELECT DISTINCT own_start AS start_date
    FROM zones
    WHERE own_start - 28 >= (SELECT min(date) FROM scored_records) AND own_start + 28 <= (SELECT max(date) FROM scored_records)
), periods AS (
    SELECT
        cluster_id, own_start, start_date,
        coalesce(sum(cis) FILTER (date BETWEEN start_date - 28 AND start_date - 1), 0) AS earlier,
        coalesce(sum(cis) FILTER (date BETWEEN start_date + 1 AND start_date + 28), 0) AS later
    FROM zones CROSS JOIN starts LEFT JOIN scored_records USING (cluster_id)
    GROUP BY cluster_id, own_start, start_date
), matches AS (
    SELECT p.*, c.earlier AS control_earlier, c.later AS control_later
    FROM periods p LEFT JOIN periods c ON c.start_date = p.start_date AND c.own_start IS NULL
    WHERE p.own_start = p.start_date
    QUALIFY row_number() OVER (PARTITION BY p.cluster_id ORDER BY abs(c.earlier - p.earlier), c.cluster_id) <= 5
), effects AS (
    SELECT
        cluster_id, start_date, earlier::DOUBLE AS before_cis, later::DOUBLE AS after_cis,
        coalesce(sum(control_earlier), 0)::DOUBLE AS control_before_cis,
        coalesce(sum(control_later), 0)::DOUBLE AS control_after_cis,
        before_cis * control_after_cis / nullif(control_before_cis, 0) AS expected_cis
    FROM matches
    GROUP BY cluster_id, start_date, earlier, later
)
SELECT
    *,
    round(100 * (1 - after_cis / nullif(expected_cis, 0)), 9) AS deterrence_pct,
    (
        SELECT round(100 * (1 - sum(after_cis) / nullif(sum(expected_cis), 0)), 9) FROM effects WHERE expected_cis IS NOT NULL
    ) AS city_deterrence_pct
FROM effects
