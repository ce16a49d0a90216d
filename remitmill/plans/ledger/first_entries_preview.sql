SELECT * FROM {{_final_rows}} ORDER BY doc_id, row_no LIMIT 5
