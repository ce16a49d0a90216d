SELECT doc_id, count(*) AS row_count, count(invoice_number) = count(*) AS invoice_numbers_present,
    count(DISTINCT payment_advice_number) <= 1 AS single_advice_number,
    coalesce(sum(amount_settled), 0) >= 0 AS total_not_negative, count(amount_settled) > 0 AS has_amount,
    CASE
        WHEN NOT invoice_numbers_present THEN 'Missing invoice numbers'
        WHEN NOT single_advice_number THEN 'Multiple payment advice numbers'
        WHEN NOT total_not_negative THEN 'Negative total amount'
        WHEN NOT has_amount THEN 'No valid amounts found'
    END AS failure
FROM {{_ledger}}
GROUP BY doc_id
