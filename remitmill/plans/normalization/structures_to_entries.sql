WITH entries AS {{_plain_entries}}, advices AS (
    SELECT doc_id, payment_reference, payment_amount, has_payment_info,
        coalesce(global_metadata.payment_advice_number, header.payment_advice_no) AS payment_advice_number,
        global_metadata.sendor_mail, global_metadata.original_sendor_mail, global_metadata.vendor_name,
        coalesce(global_metadata.customer_name, header.customer_name) AS customer_name
    FROM saved_structures JOIN {{resolve_payment_info}} USING (doc_id)
)
SELECT * FROM {{_settled_rows}}
