-- The result with the rule extractor, less the reply text, whose spelling is Spark's own.
WITH windows AS (SELECT doc_id, window_text AS text FROM {{focus_window}}), answers AS (
    WITH advice_texts AS (FROM windows)
    SELECT doc_id, payment_advice_no, count(line_no) AS entry_count
    FROM {{header_metadata}} LEFT JOIN {{wrapped_line_items}} USING (doc_id)
    GROUP BY ALL
)
SELECT doc_id, min(doc_id) OVER (PARTITION BY text) AS served_by,
    CASE WHEN regexp_matches(text, '[^ \t\r\n]') THEN 'ok' ELSE 'failed' END AS status, entry_count, payment_advice_no
FROM windows JOIN answers USING (doc_id)
