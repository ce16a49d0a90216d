SELECT doc_id, row_no, strftime({{_payment_day}}, '%d-%m-%Y') AS payment_date, payment_advice_number, invoice_number,
    CAST(NULL AS VARCHAR) AS invoice_date, customer_name,
    (SELECT min(customer_id) FROM customer_accounts a WHERE a.customer_name = nullif(e.customer_name, ''))
        AS customer_id,
    CAST(NULL AS VARCHAR) AS utr, entry_type AS doc_type, other_document_number AS doc_number,
    amount_settled AS amount_paid, CASE WHEN entry_type = 'TDS' THEN -amount_settled END AS tds_deducted, currency,
    CAST(NULL AS VARCHAR) AS pa_link
FROM {{_ledger}} e
