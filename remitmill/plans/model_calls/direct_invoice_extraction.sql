WITH advice_files AS (SELECT DISTINCT doc_id FROM advice_pages), advice_texts AS {{assemble_documents}}, elements AS (
    SELECT *, json_type(element, '$.amount') AS amount_type, element ->> 'amount' AS amount_text,
        [{{_scalar_text}}
            FOR scalar IN json_extract(element, ['invoice_number', 'date', 'invoice_date', 'description'])]
            AS texts
    FROM {{_invoice_elements}}
)
SELECT call_id, row_no, doc_id, CAST(coalesce(length(section), 0) AS INTEGER) AS section_chars,
    texts[1] AS invoice_number, coalesce(texts[2], texts[3]) AS invoice_date, texts[4] AS description,
    CASE
        WHEN amount_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(amount_text AS DOUBLE)
        WHEN amount_type = 'VARCHAR' THEN CAST({{_signed_amount}} AS DOUBLE)
    END AS amount
FROM elements LEFT JOIN {{invoice_section}} USING (doc_id)
