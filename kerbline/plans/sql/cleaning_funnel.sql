WITH stages(stage_no, stage, reason) AS (
    VALUES
        (0, 'input', NULL), (1, 'valid_time', 'bad_time'), (2, 'deduplicated', 'repeat'),
        (3, 'in_box', 'outside_box'), (4, 'status_kept', 'invalid_status'),
        (5, 'has_labels', 'no_labels'), (6, 'scored', 'zero_score')
)
SELECT
    stage_no,
    stage,
    ((SELECT count(*) FROM violations) - sum(count(record_id)) OVER (ORDER BY stage_no))::BIGINT AS n_rows,
    count(record_id) AS n_removed
FROM stages LEFT JOIN dropped_records USING (reason)
GROUP BY stage_no, stage
