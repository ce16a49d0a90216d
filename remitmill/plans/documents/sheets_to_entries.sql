WITH sheet AS (
    SELECT doc_id, row_no, cells AS row_cells, first_value(cells) OVER downwards AS headings
    FROM (SELECT DISTINCT * FROM sheet_rows)
    WINDOW downwards AS (PARTITION BY doc_id ORDER BY row_no)
    QUALIFY row_number() OVER downwards > 1
), cells AS (
    SELECT doc_id, row_no AS entry_no, column_no, trim(headings[column_no], E' \t\r\n') AS heading,
        trim(row_cells[column_no], E' \t\r\n') AS value
    FROM (SELECT *, generate_subscripts(row_cells, 1) AS column_no FROM sheet)
    WHERE value <> ''
), entries AS {{_entry_roles}}, parties AS (
    SELECT doc_id,
        first(value ORDER BY entry_no, column_no) FILTER (lower(heading) = 'advice no') AS payment_advice_number,
        first(value ORDER BY entry_no, column_no) FILTER (lower(heading) = 'payee') AS vendor_name,
        first(value ORDER BY entry_no, column_no) FILTER (lower(heading) = 'customer name') AS customer_name
    FROM cells
    GROUP BY doc_id
)
SELECT doc_id, entry_no AS row_no, payment_advice_number,
    CAST(NULL AS VARCHAR) AS sendor_mail, CAST(NULL AS VARCHAR) AS original_sendor_mail, vendor_name, customer_name,
    entry_type, CAST(amount_settled AS DOUBLE) AS amount_settled, other_document_number, invoice_number
FROM {{_classified}} JOIN parties USING (doc_id)
