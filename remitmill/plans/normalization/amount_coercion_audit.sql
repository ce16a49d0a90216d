SELECT doc_id, item_no, amount_text, {{_coerced_amount}} AS coerced_amount, {{_signed_amount}} AS signed_amount,
    CASE
        WHEN signed_amount IS NULL THEN 'unreadable'
        WHEN coerced_amount IS NULL THEN 'value_lost'
        WHEN abs(coerced_amount - signed_amount) < 0.006 THEN NULL
        WHEN abs(coerced_amount + signed_amount) < 0.006 THEN 'sign_lost'
        ELSE 'value_changed'
    END AS problem
FROM {{_items}}
WHERE amount_text IS NOT NULL AND problem IS NOT NULL
