-- Number, description and amount of every saved entry, null entries included.
WITH cells AS {{_structure_cells}}
SELECT doc_id, entry_no, number, description, amount
FROM {{_structure_entries}} LEFT JOIN {{_entry_roles}} USING (doc_id, entry_no)
