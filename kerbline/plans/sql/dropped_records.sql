SELECT
    record_id,
    CASE
        WHEN created_at IS NULL THEN 'bad_time'
        WHEN record_id != first_record_id THEN 'repeat'
        WHEN in_box IS NOT TRUE THEN 'outside_box'
        WHEN validation_status IN ('rejected', 'duplicate') THEN 'invalid_status'
        WHEN record_id NOT IN (SELECT record_id FROM labelled_records) THEN 'no_labels'
        ELSE 'zero_score'
    END AS reason,
    if(created_at IS NOT NULL AND record_id != first_record_id, first_record_id, NULL) AS first_record_id
FROM timed_records
ANTI JOIN scored_records USING (record_id)
