WITH stated AS (
    SELECT doc_id, global_metadata AS m, replace(global_metadata.payment_amount, '-', '') AS amount_text
    FROM saved_structures
)
SELECT doc_id,
    coalesce(nullif(m.payment_utr, ''), nullif(m.payment_number, ''), nullif(m.payment_advice_number, ''))
        AS payment_reference,
    CASE
        WHEN m.payment_utr <> '' THEN 'payment_utr'
        WHEN m.payment_number <> '' THEN 'payment_number'
        WHEN m.payment_advice_number <> '' THEN 'payment_advice_number'
    END AS reference_source,
    {{_coerced_amount}} AS payment_amount,
    payment_reference IS NOT NULL OR coalesce(payment_amount <> 0, false) AS has_payment_info
FROM stated
