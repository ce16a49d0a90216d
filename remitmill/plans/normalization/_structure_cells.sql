-- Every cell of every saved entry, in the entry's order.
SELECT doc_id, entry_no, generate_subscripts(map_keys(entry), 1) AS column_no,
    unnest(map_keys(entry)) AS heading, unnest(map_values(entry)) AS value
FROM {{_structure_entries}}
