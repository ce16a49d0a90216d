SELECT doc_id, item_no,
    coalesce(item['Payment Advice number'], header.payment_advice_no) AS payment_advice_number,
    item['Sendor mail'] AS sendor_mail, item['Original sendor mail'] AS original_sendor_mail,
    item['Vendor name (Payee name)'] AS vendor_name,
    coalesce(item['Customer Name as per Payment advice'], header.customer_name) AS customer_name,
    item['Entry type'] AS entry_type, {{_coerced_amount}} AS amount_settled,
    item['Other document number'] AS other_document_number, item['Invoice number'] AS invoice_number
FROM {{_items}} LEFT JOIN saved_structures USING (doc_id)
