SELECT *, coalesce(nullif(invoice_number, ''), nullif(other_document_number, '')) AS document_number,
    {{_info_count}} AS info_count,
    greatest(count(document_number) OVER (PARTITION BY doc_id, document_number) - 1, 0) AS dropped_rows
FROM {{_final_rows}}
QUALIFY document_number IS NULL
    OR row_number() OVER (PARTITION BY doc_id, document_number ORDER BY info_count DESC, row_no) = 1
