-- How many of the nine fields aren't null.
CAST(list_count([
    payment_advice_number, sendor_mail, original_sendor_mail, vendor_name, customer_name,
    entry_type, CAST(amount_settled AS VARCHAR), other_document_number, invoice_number
]) AS INTEGER)
