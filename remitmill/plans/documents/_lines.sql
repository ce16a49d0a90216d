-- Every line of every text, trimmed and numbered.
SELECT doc_id, position, trim(line, E' \t\r') AS line
FROM (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM (SELECT doc_id, string_split(text, E'\n') AS lines FROM advice_texts)
)
