WITH advices AS (
    SELECT doc_id, [nullif(trim(value, E' \t\r\n'), '') FOR value IN [
        global_metadata.payment_date, header.payment_date,
        global_metadata.payment_advice_number, header.payment_advice_no,
        global_metadata.customer_name, header.customer_name, header.currency
    ]] AS stated
    FROM saved_structures
), dated AS (
    SELECT doc_id, entry_no, first(trim(value, E' \t\r\n') ORDER BY column_no) AS printed
    FROM {{_structure_cells}}
    WHERE lower(heading) IN ('invoice date', 'doc date', 'date') AND trim(value, E' \t\r\n') <> ''
    GROUP BY ALL
), items AS (
    SELECT doc_id, entry_no, coalesce(invoice_number, other_document_number) AS number, amount_settled, entry_type, stated,
        [strftime({{_payment_day}}, '%d-%m-%Y') FOR payment_date IN [printed, coalesce(stated[1], stated[2])]] AS dates
    FROM {{classify_entries}} JOIN advices USING (doc_id) LEFT JOIN dated USING (doc_id, entry_no)
)
SELECT doc_id, entry_no, number AS invoice_number, dates[1] AS invoice_date,
    CAST(amount_settled AS DOUBLE) AS amount_paid,
    CASE entry_type WHEN 'Invoice' THEN 'Invoice' WHEN 'Debit note' THEN 'Return' WHEN 'BDPO' THEN 'Chargeback'
        ELSE 'Deduction' END AS doc_type,
    dates[2] AS payment_date, coalesce(stated[3], stated[4]) AS payment_advice_number, stated[7] AS currency,
    coalesce(stated[5], stated[6]) AS customer_name,
    concat_ws(',',
        if(invoice_number IS NULL, 'invoice_number', NULL), if(invoice_date IS NULL, 'invoice_date', NULL),
        if(amount_paid IS NULL, 'amount_paid', NULL), if(payment_date IS NULL, 'payment_date', NULL),
        if(payment_advice_number IS NULL, 'payment_advice_number', NULL), if(currency IS NULL, 'currency', NULL),
        if(customer_name IS NULL, 'customer_name', NULL)
    ) AS bad_fields,
    bad_fields = '' AS is_valid
FROM items
