WITH span AS (
    SELECT epoch_us(min(date)::TIMESTAMP) AS first_us, epoch_us((max(date) + 1)::TIMESTAMP) AS last_us FROM scored_records
), stays AS (
    SELECT cluster_id, greatest(epoch_us(arrived_at), first_us) AS from_us, least(epoch_us(left_at), last_us) AS to_us
    FROM patrol_visits, span
    WHERE arrived_at < left_at AND first_us IS NOT NULL AND from_us < to_us
), moments AS (
    -- Between two neighbouring moments a cell is watched throughout or not at all, and the hour does not change.
    SELECT DISTINCT cluster_id, unnest(range(from_us // 3600000000 * 3600000000, to_us, 3600000000) || [from_us, to_us]) AS us
    FROM stays
), stretches AS (
    SELECT cluster_id, us, lead(us) OVER (PARTITION BY cluster_id ORDER BY us) - us AS length_us FROM moments
), watched AS (
    SELECT cluster_id, us // 3600000000 % 24 AS hour, sum(length_us) / 3600000000 AS hours
    FROM stretches s
    WHERE EXISTS (FROM stays WHERE cluster_id = s.cluster_id AND from_us <= s.us AND s.us < to_us)
    GROUP BY ALL
), booked AS (
    SELECT cluster_id, hour, sum(cis) AS total, count(*) FILTER (is_watched) AS n, sum(cis) FILTER (is_watched) AS seen
    FROM (
        SELECT *, EXISTS (
            FROM stays WHERE cluster_id = r.cluster_id AND epoch_us(r.created_at) BETWEEN from_us AND to_us - 1
        ) AS is_watched
        FROM scored_records r
    )
    GROUP BY ALL
)
SELECT
    cluster_id,
    hour::INT AS hour,
    coalesce(hours, 0)::DOUBLE AS watched_hours,
    coalesce(total, 0)::DOUBLE AS total_cis,
    coalesce(n, 0) AS watched_violations,
    coalesce(seen, 0)::DOUBLE AS watched_cis,
    watched_cis / nullif(watched_hours, 0) AS cis_per_watched_hour
FROM (SELECT cluster_id, unnest(range(24)) AS hour FROM zone_ranking)
LEFT JOIN watched USING (cluster_id, hour)
LEFT JOIN booked USING (cluster_id, hour)
