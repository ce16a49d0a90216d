WITH extracted AS (
    SELECT doc_id, replied_at, (len(entries) + 4) // 5 AS due FROM {{_extraction_values}} WHERE try_no = 0
), normalized AS (
    SELECT doc_id, count(*) AS answered, max(replied_at) AS last_at, CAST(sum(item_count) AS BIGINT) AS items
    FROM {{_chosen_batches}} JOIN (SELECT DISTINCT * FROM batch_replies) USING (doc_id, try_no, batch_no, attempt)
    GROUP BY doc_id
), timed AS (
    SELECT doc_id, due, coalesce(items, 0) AS items, epoch_us(replied_at) - epoch_us(received_at) AS extraction_micros,
        CASE WHEN answered = due THEN epoch_us(last_at) - epoch_us(replied_at) END AS normalization_micros
    FROM {{_readable_pdfs}} LEFT JOIN extracted USING (doc_id) LEFT JOIN normalized USING (doc_id)
)
SELECT doc_id,
    CASE
        WHEN coalesce(extraction_micros > 300000000, true) THEN 'extraction_timeout'
        WHEN due = 0 THEN 'no_entries'
        WHEN coalesce(normalization_micros > 60000000, true) THEN 'normalization_timeout'
        WHEN items = 0 THEN 'no_items'
        ELSE 'ok'
    END AS outcome,
    extraction_micros, normalization_micros,
    CASE WHEN outcome = 'ok' THEN items ELSE 0 END AS record_count, items - record_count AS rows_withheld
FROM timed
