-- The batches that the extracted entries fall into, with their sizes.
SELECT doc_id, try_no, CAST((entry_no + 4) // 5 AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS entry_count
FROM (SELECT doc_id, try_no, generate_subscripts(entries, 1) AS entry_no FROM {{_extraction_values}})
GROUP BY ALL
