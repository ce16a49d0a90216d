SELECT count(*) AS total_records, count(DISTINCT doc_id) AS document_count,
    count(DISTINCT invoice_number) AS unique_invoices,
    CAST(coalesce(sum(amount_settled), 0) AS DECIMAL(28, 2)) AS total_amount,
    CAST(
        total_amount
        - coalesce(sum(amount_settled) FILTER (entry_type IN ('BDPO', 'Bank receipt') AND amount_settled > 0), 0)
        AS DECIMAL(28, 2)
    ) AS total_without_payments,
    CASE WHEN count(currency) = 0 THEN '' ELSE first(currency ORDER BY doc_id, row_no) END AS currency
FROM {{_ledger}}
