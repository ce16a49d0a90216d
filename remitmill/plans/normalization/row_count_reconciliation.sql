SELECT doc_id, coalesce(len(financial_entries), 0) AS original_count, coalesce(items, 0) AS final_count,
    coalesce(global_metadata.total_row_count, original_count) AS stated_count,
    CASE WHEN final_count < original_count THEN 'short' WHEN final_count > original_count + 1 THEN 'extra' ELSE 'ok' END
        AS status
FROM saved_structures FULL JOIN (SELECT doc_id, count(*) AS items FROM {{_items}} GROUP BY doc_id) USING (doc_id)
