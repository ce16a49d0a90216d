WITH identifiers AS (
    SELECT DISTINCT doc_id, heading, trim(value, E' \t\r\n') AS id,
        list_position(['Sr No.', 'Sr.No', 'Line', 'Doc No', 'Invoice Number', 'Document'], heading) AS preference
    FROM {{_structure_cells}}
    WHERE doc_id IN (SELECT doc_id FROM {{row_count_reconciliation}} WHERE status = 'short' AND final_count > 0)
    QUALIFY preference = min(preference) OVER (PARTITION BY doc_id)
), carried AS (
    SELECT doc_id, trim(unnest([item['Invoice number'], item['Other document number']]), E' \t\r\n') AS id
    FROM saved_items
)
SELECT doc_id, heading AS identifier_heading, count(*) AS missing_count, string_agg(id, ', ' ORDER BY id) AS missing_ids
FROM identifiers ANTI JOIN carried USING (doc_id, id)
WHERE id <> ''
GROUP BY ALL
