SELECT f.doc_id,
    coalesce(string_agg('--- PAGE ' || page_no || E' ---\n' || page_text || E'\n\n', '' ORDER BY page_no), '') AS text,
    CAST(count(page_no) AS INTEGER) AS pages_used
FROM advice_files f
LEFT JOIN (SELECT DISTINCT * FROM advice_pages WHERE page_text <> '') USING (doc_id)
GROUP BY f.doc_id
