SELECT doc_id, try_no, batch_no, coalesce(attempt + 1, 0) AS next_attempt, entry_count,
    batch_no = 1 AS is_first_batch, next_attempt > 0 AS retry_mode
FROM {{_due_batches}} LEFT JOIN {{pick_batch_attempt}} USING (doc_id, try_no, batch_no)
WHERE is_complete IS NOT TRUE AND next_attempt <= 2
