WITH batches AS (
    SELECT doc_id, list(attempt) AS answered, coalesce(min(attempt) FILTER (is_complete AND attempt >= 0), 3) AS done_in
    FROM {{_batch_items}}
    GROUP BY doc_id, try_no, batch_no
)
SELECT round_no, count(doc_id) AS asked, count(doc_id) FILTER (NOT list_contains(answered, round_no)) AS unanswered,
    count(doc_id) FILTER (done_in = round_no) AS completed, asked - completed AS still_open,
    count(DISTINCT doc_id) FILTER (done_in > round_no) AS open_documents
FROM (SELECT unnest([0, 1, 2]) AS round_no) LEFT JOIN batches ON done_in >= round_no
GROUP BY round_no
