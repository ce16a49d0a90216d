-- Every extraction reply once, with its JSON value and, where its shape is usable, its entries.
WITH tried AS (
    SELECT *,
        [{{_strict_json}} FOR json_text IN [content, split_part(split_part(content, '```json', 2), '```', 1)]]
            AS readings
    FROM (SELECT DISTINCT * FROM extraction_replies)
)
SELECT * EXCLUDE (readings), readings[1] IS NULL AND coalesce(contains(content, '```json'), false) AS fenced,
    coalesce(readings[1], readings[2]) AS value,
    CASE
        WHEN json_type(value, '$.global_metadata') = 'OBJECT' AND json_type(value, '$.financial_entries') = 'ARRAY'
            THEN 'object'
        WHEN json_type(value) = 'ARRAY' THEN 'list'
        ELSE 'invalid'
    END AS shape,
    CASE shape
        WHEN 'object' THEN json_extract(value, '$.financial_entries[*]')
        WHEN 'list' THEN json_extract(value, '$[*]')
        ELSE []
    END AS entries
FROM tried
