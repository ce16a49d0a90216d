-- Each text's metadata with what it says of the payment.
SELECT *, coalesce(payment_utr, payment_number, payment_advice_number) AS payment_reference,
    payment_reference IS NOT NULL OR payment_amount IS NOT NULL AS has_payment_info
FROM {{global_metadata_by_rule}}
