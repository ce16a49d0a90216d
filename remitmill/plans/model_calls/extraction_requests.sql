SELECT doc_id,
    E'Return JSON like {"global_metadata": {}, "financial_entries": []}.\nDOCUMENT TEXT: ' || window_text
        || E'\nList every row.' AS request,
    CAST(length(request) AS INTEGER) AS request_chars, 4000 AS max_tokens
FROM {{focus_window}}
