SELECT doc_id,
    coalesce(
        string_agg('--- PAGE ' || page_no || E' ---\n' || nullif(page_text, '') || E'\n\n', '' ORDER BY page_no), ''
    ) AS text,
    CAST(count(nullif(page_text, '')) AS INTEGER) AS pages_used,
    epoch_us(max(read_at)) - epoch_us(min(read_at)) AS wait_micros
FROM (SELECT DISTINCT * FROM advice_pages) JOIN advice_files USING (doc_id)
WHERE page_no BETWEEN 1 AND page_count
GROUP BY doc_id, page_count
HAVING count(*) = page_count
