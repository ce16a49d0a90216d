-- The final rows that each try at each readable PDF gives.
WITH items AS (
    SELECT doc_id, try_no, batch_no, generate_subscripts(items, 1) AS item_no, unnest(items) AS item
    FROM {{_batch_items}}
    SEMI JOIN {{pick_batch_attempt}} USING (doc_id, try_no, batch_no, attempt)
    SEMI JOIN {{_due_batches}} USING (doc_id, try_no, batch_no)
    SEMI JOIN {{_readable_pdfs}} USING (doc_id)
), fields AS (
    SELECT *, json_type(item, '$."Amount settled"') AS amount_type, item ->> 'Amount settled' AS amount_text,
        [{{_scalar_text}} FOR scalar IN json_extract(item, [
            'Payment Advice number', 'Sendor mail', 'Original sendor mail', 'Vendor name (Payee name)',
            'Customer Name as per Payment advice', 'Entry type', 'Other document number', 'Invoice number'
        ])] AS texts
    FROM items
)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id, try_no ORDER BY batch_no, item_no) AS INTEGER) AS row_no,
    try_no, coalesce(texts[1], payment_advice_no) AS payment_advice_number, texts[2] AS sendor_mail,
    texts[3] AS original_sendor_mail, texts[4] AS vendor_name,
    coalesce(texts[5], headers.customer_name) AS customer_name,
    texts[6] AS entry_type,
    CASE
        WHEN amount_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(amount_text AS DOUBLE)
        WHEN amount_type = 'VARCHAR' THEN {{_coerced_amount}}
    END AS amount_settled,
    texts[7] AS other_document_number, texts[8] AS invoice_number
FROM fields JOIN {{_file_headers}} headers USING (doc_id)
