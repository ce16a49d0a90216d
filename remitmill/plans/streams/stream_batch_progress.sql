SELECT doc_id, try_no, count(*) AS batches_seen, count(*) FILTER (is_complete) AS batches_complete,
    count(*) FILTER (NOT is_complete AND attempt = 2) AS batches_given_up,
    count(*) FILTER (NOT is_complete AND attempt < 2) AS batches_open, CAST(sum(item_count) AS BIGINT) AS item_count
FROM {{pick_batch_attempt}}
GROUP BY doc_id, try_no
