WITH profiles AS (
    SELECT doc_id, count(*) AS record_count,
        count(*) FILTER (entry_type = 'Invoice') AS invoice_rows, count(*) FILTER (entry_type = 'TDS') AS tds_rows,
        count(*) FILTER (entry_type = 'BDPO') AS bdpo_rows,
        count(*) FILTER (entry_type = 'Debit note') AS debit_note_rows,
        count(*) FILTER (entry_type = 'Bank receipt') AS bank_receipt_rows,
        record_count - invoice_rows - tds_rows - bdpo_rows - debit_note_rows - bank_receipt_rows AS other_rows,
        CAST(sum(9 - {{_info_count}}) AS BIGINT) AS null_cells
    FROM {{folder_to_csv_run}}
    GROUP BY doc_id
)
SELECT doc_id, entry_count AS extracted_count, record_count, record_count < entry_count AS rows_lost,
    profiles.* EXCLUDE (doc_id, record_count), payment_date, currency
FROM profiles JOIN {{parse_extraction_replies}} USING (doc_id) JOIN {{_file_headers}} USING (doc_id)
WHERE try_no = 0
