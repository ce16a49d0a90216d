-- The reply that counts for each due batch of the first try at each readable PDF.
SELECT *
FROM {{_batch_items}}
SEMI JOIN {{pick_batch_attempt}} USING (doc_id, try_no, batch_no, attempt)
SEMI JOIN {{_due_batches}} USING (doc_id, try_no, batch_no)
SEMI JOIN {{_readable_pdfs}} USING (doc_id)
WHERE try_no = 0
