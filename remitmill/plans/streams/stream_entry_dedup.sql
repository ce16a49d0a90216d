SELECT DISTINCT customer_name, payment_advice_number, entry_type, amount_settled, other_document_number, invoice_number
FROM settled_entries
