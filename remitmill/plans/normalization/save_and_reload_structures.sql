SELECT doc_id, header.payment_advice_no, global_metadata.vendor_name, global_metadata.payment_amount,
    global_metadata.total_row_count, len(financial_entries) AS entry_count,
    coalesce(cells, 0) AS cell_count, CAST(coalesce(chars, 0) AS BIGINT) AS value_chars
FROM saved_structures
LEFT JOIN (SELECT doc_id, count(*) AS cells, sum(length(value)) AS chars FROM {{_structure_cells}} GROUP BY doc_id)
    USING (doc_id)
