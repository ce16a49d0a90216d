-- From the relations "entries" and "advices", the final rows with the payment sorted in after the fifth entry.
WITH unnumbered AS (
    SELECT doc_id, entry_no AS place, false AS is_payment, entry_type, CAST(amount_settled AS DOUBLE) AS amount_settled,
        other_document_number, invoice_number
    FROM {{_classified}}
    UNION ALL
    SELECT doc_id, 5.5, true, 'BDPO', CAST(payment_amount AS DOUBLE), payment_reference, NULL
    FROM advices
    WHERE has_payment_info AND doc_id IN (SELECT doc_id FROM entries)
)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY place) AS INTEGER) AS row_no, is_payment,
    payment_advice_number, sendor_mail, original_sendor_mail, vendor_name, customer_name,
    entry_type, amount_settled, other_document_number, invoice_number
FROM unnumbered JOIN advices USING (doc_id)
