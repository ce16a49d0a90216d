-- Number, description and amount of each entry, from the first layout that a text has rows in.
WITH cells AS (
    SELECT doc_id, row_no AS entry_no, column_no, heading, cell_text AS value FROM {{piped_table_rows}}
), found AS (
    SELECT 1 AS layout, doc_id, line_no AS entry_no, document_number AS number, description, amount_paid AS amount
    FROM {{wrapped_line_items}}
    UNION ALL
    SELECT 2, doc_id, entry_no, number, description, amount FROM {{_entry_roles}}
    UNION ALL
    SELECT 3, doc_id, line_no, document_number, description, amount_paid FROM {{labelled_invoice_blocks}}
)
SELECT * FROM found QUALIFY layout = min(layout) OVER (PARTITION BY doc_id)
