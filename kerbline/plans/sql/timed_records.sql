-- Raw records with their instants, and the id of the first record that they are a copy of.
WITH instants AS (
    SELECT text, try_cast(if(regexp_matches(text[20:], '[Z+-]'), text, text || 'Z') AS TIMESTAMPTZ) AS instant
    FROM (SELECT created_datetime AS text FROM violations UNION SELECT modified_datetime FROM violations)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:\d\d)?)?')
        AND text NOT LIKE '0000%'
)
SELECT
    violations.*,
    -- Parquet statistics leave out NaN, so a range test alone can be optimised into letting it through.
    latitude BETWEEN 12.7 AND 13.3 AND longitude BETWEEN 77.3 AND 77.9 AND NOT isnan(latitude + longitude) AS in_box,
    timezone('UTC', created.instant) AS created_at,
    timezone('UTC', modified.instant) AS modified_at,
    min(record_id) OVER (
        PARTITION BY coalesce(latitude, 'NaN'), coalesce(longitude, 'NaN'), vehicle_number, created.instant
    ) AS first_record_id
FROM violations
LEFT JOIN instants created ON created.text = created_datetime
LEFT JOIN instants modified ON modified.text = modified_datetime
