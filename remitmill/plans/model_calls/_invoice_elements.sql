-- The JSON elements of every successful one-step call.
WITH messages AS (
    SELECT call_id, doc_id, json_extract({{_strict_json}}, '$.choices[0].message.content') AS message
    FROM (SELECT *, body AS json_text FROM direct_replies WHERE status_code = 200)
), answers AS (
    SELECT call_id, doc_id, {{_strict_json}} AS answer
    FROM (SELECT *, message ->> '$' AS json_text FROM messages WHERE json_type(message) = 'VARCHAR')
), listed AS (
    SELECT call_id, doc_id,
        CASE
            WHEN json_type(answer, '$.invoices') = 'ARRAY' THEN json_extract(answer, '$.invoices[*]')
            ELSE coalesce(
                [json_extract(part, '$[*]') FOR part IN json_extract(answer, '$.*') IF json_array_length(part) > 0][1],
                [answer]
            )
        END AS elements
    FROM answers
    WHERE json_type(answer) = 'OBJECT'
)
SELECT call_id, doc_id, CAST(generate_subscripts(elements, 1) AS INTEGER) AS row_no, unnest(elements) AS element
FROM listed
