SELECT *, count(*) OVER same_entry AS group_size
FROM {{_final_rows}}
WINDOW same_entry AS (PARTITION BY doc_id, invoice_number, entry_type, amount_settled)
QUALIFY row_no = min(row_no) OVER same_entry
