-- Every export line but empty ones and headers, with its fields. A malformed line has no record_id.
WITH tokens AS (
    SELECT file_name, line_text, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written
    FROM export_lines
    WHERE line_text NOT IN (
        '',
        'record_id,created_datetime,modified_datetime,latitude,longitude,vehicle_number,vehicle_type,'
            || 'violation_type,validation_status,police_station,location,junction_name,description,'
            || 'closed_datetime,action_taken_timestamp'
    )
)
SELECT
    file_name,
    [
        if(text IN ('', 'NULL', 'null', 'NA', 'N/A', 'NaN', 'None'), NULL, text)
        FOR text IN [if(token[1] = '"', replace(token[2:-2], '""', '"'), token) FOR token IN written]
    ] AS fields,
    CASE
        WHEN len(written) = 15 AND array_to_string(written, ',') = line_text
            AND regexp_full_match(fields[1], '\s*[+-]?\d+\s*')
        THEN try_cast(fields[1] AS BIGINT)
    END AS record_id
FROM tokens
