-- The tests check the JSON texts and the request by parsing them.
SELECT doc_id, CAST((entry_no + 4) // 5 AS INTEGER) AS batch_no, min(entry_no) AS first_entry_no,
    CAST(count(*) AS INTEGER) AS entry_count, batch_no = 1 AS is_first_batch,
    CASE WHEN NOT has_payment_info THEN 'no_info' WHEN batch_no = 1 THEN 'create' ELSE 'do_not_create' END
        AS payment_instruction,
    2000 AS max_tokens
FROM {{_structure_entries}} JOIN {{resolve_payment_info}} USING (doc_id)
GROUP BY doc_id, batch_no, has_payment_info
