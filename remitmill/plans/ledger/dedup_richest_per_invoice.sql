WITH kept AS (
    SELECT * EXCLUDE (group_size), {{_info_count}} AS info_count
    FROM {{dedup_exact_entries}}
    QUALIFY row_number() OVER (PARTITION BY doc_id, invoice_number ORDER BY info_count DESC, row_no) = 1
)
SELECT *, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY info_count DESC, row_no) AS INTEGER) AS output_no
FROM kept
