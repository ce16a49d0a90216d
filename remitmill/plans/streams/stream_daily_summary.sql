SELECT CAST(processed_at AS DATE) AS processed_date, currency, entry_type, count(*) AS record_count,
    CAST(coalesce(sum(amount_settled), 0) AS DECIMAL(28, 2)) AS total_amount,
    count(*) - count(amount_settled) AS null_amounts,
    count(*) - count(coalesce(invoice_number, other_document_number)) AS unnumbered_rows
FROM {{_ledger}}
GROUP BY ALL
