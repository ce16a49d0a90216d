WITH entries AS (
    SELECT doc_id, try_no, CAST(generate_subscripts(entries, 1) AS INTEGER) AS entry_no, unnest(entries) AS entry
    FROM {{_extraction_values}}
), cells AS (
    SELECT doc_id, try_no, entry_no, generate_subscripts(json_keys(entry), 1) AS position,
        unnest(json_keys(entry)) AS heading, unnest(json_extract(entry, '$.*')) AS cell
    FROM entries
    WHERE json_type(entry) = 'OBJECT'
)
SELECT doc_id, try_no, entry_no, heading,
    CASE
        WHEN json_type(cell) = 'VARCHAR' THEN 'string'
        WHEN json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE coalesce(lower(json_type(cell)), 'null')
    END AS value_kind,
    CASE WHEN value_kind = 'string' THEN cell ->> '$' END AS text_value,
    CASE WHEN value_kind = 'number' THEN CAST(cell ->> '$' AS DOUBLE) END AS number_value
FROM cells
QUALIFY position = max(position) OVER (PARTITION BY doc_id, try_no, entry_no, heading)
