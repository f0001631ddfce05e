WITH any_status AS (
    WITH timed_records AS (SELECT * REPLACE (NULL::VARCHAR AS validation_status) FROM timed_records),
    clean_violations AS (${clean_violations}),
    violation_labels AS (${violation_labels}),
    labelled_records AS (${labelled_records})
    FROM (${scored_records})
), kept AS (
    SELECT 'all' AS policy, * FROM any_status
    UNION ALL
    SELECT 'standard', * FROM any_status SEMI JOIN scored_records USING (record_id)
    UNION ALL
    SELECT 'approved_only', * FROM any_status
    WHERE record_id IN (SELECT record_id FROM violations WHERE validation_status = 'approved')
), rankings AS (
    SELECT name AS policy, cluster_id, total_violations, total_cis, epi, priority_rank, priority_tier
    FROM (SELECT DISTINCT policy AS name FROM kept), LATERAL (
        WITH scored_records AS (FROM kept WHERE policy = name),
        zone_metrics AS (${zone_metrics})
        FROM (${zone_ranking}) JOIN zone_metrics USING (cluster_id)
    )
)
SELECT rankings.*, standard.priority_rank AS standard_rank
FROM rankings LEFT JOIN zone_ranking standard USING (cluster_id)
