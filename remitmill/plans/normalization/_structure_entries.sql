-- Every element of every saved list of entries, numbered.
SELECT doc_id, CAST(generate_subscripts(financial_entries, 1) AS INTEGER) AS entry_no,
    unnest(financial_entries) AS entry
FROM saved_structures
