WITH counts AS (SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (doc_id, row_no))) FROM {{_final_rows}})
SELECT column_name,
    list_position([
        'payment_advice_number', 'sendor_mail', 'original_sendor_mail', 'vendor_name', 'customer_name',
        'entry_type', 'amount_settled', 'other_document_number', 'invoice_number'
    ], column_name) AS column_no,
    row_count - filled AS null_count, row_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)
