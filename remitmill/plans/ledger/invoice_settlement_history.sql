SELECT vendor_name, invoice AS invoice_number, count(*) FILTER (entry_type = 'Invoice') AS invoice_rows,
    count(*) FILTER (entry_type = 'TDS') AS tds_rows, count(DISTINCT doc_id) AS document_count,
    CAST(coalesce(sum(amount_settled) FILTER (entry_type = 'Invoice'), 0) AS DECIMAL(28, 2)) AS amount_paid,
    CAST(coalesce(-sum(amount_settled) FILTER (entry_type = 'TDS'), 0) AS DECIMAL(28, 2)) AS tds_deducted,
    CASE WHEN invoice_rows = 0 THEN 'tds_only' WHEN tds_rows = 0 THEN 'no_tds' ELSE 'matched' END AS status
FROM {{_invoice_rows}}
GROUP BY vendor_name, invoice
