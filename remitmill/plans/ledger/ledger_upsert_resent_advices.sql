SELECT * EXCLUDE (payment_date, currency, processed_at)
FROM {{_ledger}}
QUALIFY coalesce(customer_name, '') = '' OR coalesce(payment_advice_number, '') = ''
    OR doc_id = first_value(doc_id) OVER (
        PARTITION BY customer_name, payment_advice_number ORDER BY processed_at DESC, doc_id DESC
    )
