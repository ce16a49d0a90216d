-- The result with the default extractor.
WITH sections AS (SELECT doc_id, section AS text FROM {{invoice_section}}), items AS (
    WITH advice_texts AS (FROM sections)
    SELECT *
    FROM (SELECT 1 AS layout, * FROM {{wrapped_line_items}} UNION ALL SELECT 2, * FROM {{labelled_invoice_blocks}})
    QUALIFY layout = min(layout) OVER (PARTITION BY doc_id)
)
SELECT doc_id, coalesce(line_no, 0) AS row_no,
    CASE WHEN line_no IS NOT NULL THEN 'ok' WHEN regexp_matches(text, '[^ \t\r\n]') THEN 'empty' ELSE 'failed' END
        AS status,
    document_number AS invoice_number, invoice_date, description, CAST(amount_paid AS DOUBLE) AS amount
FROM sections LEFT JOIN items USING (doc_id)
