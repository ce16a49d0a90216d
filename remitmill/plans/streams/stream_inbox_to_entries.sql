SELECT doc_id, row_no, CAST(received_at AS DATE) AS received_date, entries.* EXCLUDE (doc_id, row_no)
FROM {{text_advices_to_entries}} entries JOIN advice_texts USING (doc_id)
