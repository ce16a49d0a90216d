WITH advice_texts AS (SELECT DISTINCT doc_id, page_text AS text FROM advice_pages WHERE page_no = 1)
SELECT doc_id, text AS page_text, payment_advice_no, payment_date, customer_name, currency
FROM advice_texts JOIN {{header_metadata}} USING (doc_id)
