SELECT doc_id, try_no, batch_no, attempt, item_count,
    CASE
        WHEN item_count < entries_sent THEN 'short'
        WHEN item_count = entries_sent THEN 'exact'
        WHEN item_count - 1 = entries_sent THEN 'plus_one'
        ELSE 'over'
    END AS count_class,
    len([item FOR item IN items IF (item ->> 'Entry type') = 'Bank receipt']) > 0 AS has_bank_receipt,
    batch_no = 1 AS is_first_batch, attempt > 0 AS is_retry
FROM {{_batch_items}}
