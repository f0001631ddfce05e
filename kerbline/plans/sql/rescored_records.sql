-- The scored records once all updates are merged.
WITH violations AS (FROM merge_violation_updates),
timed_records AS (${timed_records}),
clean_violations AS (${clean_violations}),
violation_labels AS (${violation_labels}),
labelled_records AS (${labelled_records})
FROM (${scored_records})
