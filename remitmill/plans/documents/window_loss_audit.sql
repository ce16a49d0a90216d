WITH long_texts AS (SELECT doc_id, text FROM advice_texts WHERE length(text) > 16000),
windows AS (WITH advice_texts AS (FROM long_texts) SELECT doc_id, window_text AS text FROM {{focus_window}}),
in_full AS (
    WITH advice_texts AS (FROM long_texts)
    SELECT doc_id, count(*) AS entries, sum(amount) AS total FROM {{_text_entries}} GROUP BY doc_id
), in_window AS (
    WITH advice_texts AS (FROM windows)
    SELECT doc_id, count(*) AS entries, sum(amount) AS total FROM {{_text_entries}} GROUP BY doc_id
)
SELECT doc_id, length(text) AS text_chars,
    coalesce(in_full.entries, 0) AS full_entries, coalesce(in_window.entries, 0) AS window_entries,
    full_entries - window_entries AS lost_entries,
    CAST(coalesce(in_full.total, 0) AS DECIMAL(28, 2)) AS full_total,
    CAST(coalesce(in_window.total, 0) AS DECIMAL(28, 2)) AS window_total
FROM long_texts LEFT JOIN in_full USING (doc_id) LEFT JOIN in_window USING (doc_id)
