-- The result with the two default providers.
WITH texts AS (SELECT doc_id, text FROM {{assemble_documents}} SEMI JOIN {{_readable_pdfs}} USING (doc_id)),
records AS (
    WITH advice_texts AS (FROM texts)
    SELECT doc_id, 'rules' AS provider, is_payment FROM {{text_advices_to_entries}}
    UNION ALL
    SELECT doc_id, 'patterns', false FROM {{fallback_invoice_scan}} WHERE scan_mode = 'repaired'
)
SELECT doc_id, provider, count(*) FILTER (NOT is_payment) AS entry_count, count(is_payment) AS record_count,
    3 AS stages_timed
FROM (SELECT doc_id, unnest(['rules', 'patterns']) AS provider FROM texts) LEFT JOIN records USING (doc_id, provider)
GROUP BY ALL
