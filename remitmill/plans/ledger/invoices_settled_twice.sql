SELECT doc_id, row_no, vendor_name, invoice_number, amount_settled, payment_advice_number,
    first_value(doc_id) OVER same_payment AS first_doc_id,
    first_value(payment_advice_number) OVER same_payment AS first_advice_number,
    CAST(CAST(processed_at AS DATE) - CAST(first_value(processed_at) OVER same_payment AS DATE) AS INTEGER)
        AS days_later
FROM {{_ledger}}
WHERE entry_type = 'Invoice' AND amount_settled > 0
    AND vendor_name <> '' AND invoice_number <> '' AND payment_advice_number <> ''
WINDOW same_payment AS (PARTITION BY vendor_name, invoice_number, amount_settled ORDER BY processed_at, doc_id, row_no)
QUALIFY doc_id <> first_doc_id AND payment_advice_number <> first_advice_number
