SELECT f.doc_id,
    CASE WHEN r.doc_id IS NULL THEN 'timed_out' WHEN content IS NULL THEN 'failed' ELSE 'answered' END AS status,
    provider, epoch_us(replied_at) - epoch_us(received_at) AS wait_micros
FROM {{_readable_pdfs}} f
LEFT JOIN (SELECT DISTINCT * FROM extraction_replies WHERE try_no = 0) r
    ON r.doc_id = f.doc_id AND replied_at BETWEEN received_at AND received_at + INTERVAL 300 SECONDS
