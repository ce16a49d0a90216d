SELECT * EXCLUDE (doc_id, row_no), 9 AS member_count FROM {{_final_rows}}
