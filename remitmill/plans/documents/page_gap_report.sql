SELECT doc_id, path, page_count,
    page_count - count(*) FILTER (page_no BETWEEN 1 AND page_count) AS lost_pages,
    count(*) FILTER (page_no BETWEEN 1 AND page_count AND trim(coalesce(page_text, ''), E' \t\r\n') = '')
        AS blank_pages,
    count(*) FILTER (page_no NOT BETWEEN 1 AND page_count) AS surplus_pages
FROM {{_readable_pdfs}} LEFT JOIN (SELECT DISTINCT * FROM advice_pages) USING (doc_id)
WHERE page_count >= 0
GROUP BY doc_id, path, page_count
HAVING lost_pages + blank_pages + surplus_pages > 0
