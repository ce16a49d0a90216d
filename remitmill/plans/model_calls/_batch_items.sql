-- Every batch reply once, with its wrapper and its list of items.
WITH parsed AS (
    SELECT *, {{_strict_json}} AS value FROM (SELECT DISTINCT *, content AS json_text FROM batch_replies)
), wrapped AS (
    SELECT *,
        CASE json_type(value)
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN coalesce([
                name
                FOR name IN ['result', 'results', 'items', 'data', 'entries', 'normalized_items', 'normalized_entries']
                IF json_type(value, '$.' || name) = 'ARRAY'
            ][1], 'single')
        END AS wrapper
    FROM parsed
)
SELECT doc_id, try_no, batch_no, attempt, entries_sent, wrapper,
    CASE
        WHEN wrapper IS NULL THEN []
        WHEN wrapper = 'array' THEN json_extract(value, '$[*]')
        WHEN wrapper = 'single' THEN [value]
        ELSE json_extract(json_extract(value, '$.' || wrapper), '$[*]')
    END AS items,
    CAST(len(items) AS INTEGER) AS item_count, item_count >= entries_sent AS is_complete
FROM wrapped
