SELECT label AS violation_type, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, label) AS sort_rank
FROM violation_labels SEMI JOIN scored_records USING (record_id)
GROUP BY label
