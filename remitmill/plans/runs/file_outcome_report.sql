WITH replies AS (
    SELECT doc_id, shape, entry_count AS entries
    FROM {{parse_extraction_replies}} SEMI JOIN {{_readable_pdfs}} USING (doc_id)
    WHERE try_no = 0
)
SELECT doc_id, path,
    CASE
        WHEN path NOT LIKE '%.pdf' THEN 'skipped'
        WHEN read_error IS NOT NULL THEN 'unreadable'
        WHEN records > 0 THEN 'ok'
        WHEN text = '' THEN 'no_text'
        WHEN shape IS NULL THEN 'no_reply'
        WHEN shape = 'invalid' THEN 'extraction_failed'
        WHEN entries = 0 THEN 'no_entries'
        ELSE 'normalization_failed'
    END AS outcome,
    coalesce(entries, 0) AS entry_count, coalesce(records, 0) AS record_count
FROM advice_files
JOIN {{assemble_documents}} USING (doc_id)
LEFT JOIN replies USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS records FROM {{folder_to_csv_run}} GROUP BY doc_id) USING (doc_id)
