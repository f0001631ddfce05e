WITH grammar AS (
    SELECT $$"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'$$ AS quoted
), lists AS (
    SELECT record_id, regexp_extract_all(violation_type, quoted) AS items
    FROM clean_violations, grammar
    WHERE regexp_full_match(regexp_replace(violation_type, quoted, '""', 'g'), '\s*(""|\[\s*""(\s*,\s*"")*\s*\])\s*')
), items AS (
    SELECT record_id, generate_subscripts(items, 1) AS place, unnest(items)[2:-2] AS body, len(items) AS n
    FROM lists
)
SELECT
    record_id,
    (place - 1)::INT AS label_index,
    if(
        contains(body, '\'),
        ('"' || replace(
            regexp_replace(body, $$\\(['"])|(\\[\\/bfnrt]|\\u[[:xdigit:]]{4})|(\\)$$, '\1\2\3\3', 'g'), '"', '\"'
        ) || '"') ->> '$',
        body
    ) AS label,
    n::INT AS n_violations
FROM items
