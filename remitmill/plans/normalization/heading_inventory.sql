SELECT heading, count(DISTINCT doc_id) AS document_count, count(*) AS entry_count,
    count(*) FILTER (regexp_matches(value, '[^ \t\r\n]')) AS filled_count,
    first(doc_id ORDER BY saved_at, doc_id) AS first_doc_id
FROM {{_structure_cells}} JOIN (SELECT doc_id, saved_at FROM saved_structures) USING (doc_id)
GROUP BY heading
