WITH newest AS (
    SELECT doc_id, path FROM {{_readable_pdfs}}
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, doc_id DESC) = 1
)
SELECT doc_id, row_no, path, * EXCLUDE (doc_id, row_no, path) FROM {{folder_to_csv_run}} JOIN newest USING (doc_id)
