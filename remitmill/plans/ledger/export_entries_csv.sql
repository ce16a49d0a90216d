SELECT nullif(payment_advice_number, '') AS payment_advice_number, nullif(sendor_mail, '') AS sendor_mail,
    nullif(original_sendor_mail, '') AS original_sendor_mail, nullif(vendor_name, '') AS vendor_name,
    nullif(customer_name, '') AS customer_name, nullif(entry_type, '') AS entry_type, amount_settled,
    nullif(other_document_number, '') AS other_document_number, nullif(invoice_number, '') AS invoice_number
FROM {{_ledger}}
