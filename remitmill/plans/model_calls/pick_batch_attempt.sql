SELECT doc_id, try_no, batch_no, attempt, entries_sent, item_count, is_complete
FROM {{_batch_items}}
WHERE attempt IN (0, 1, 2)
WINDOW batch AS (PARTITION BY doc_id, try_no, batch_no)
QUALIFY attempt = coalesce(min(attempt) FILTER (is_complete) OVER batch, max(attempt) OVER batch)
