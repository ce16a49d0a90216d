SELECT doc_id, entry_no, entry['Invoice description'] AS description,
    nullif(regexp_matches(description, '(?i)bdpo|co-op|coop|marketing'), false) AS is_bdpo
FROM {{_structure_entries}}
