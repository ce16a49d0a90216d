WITH cells AS {{_structure_cells}}, headings AS (
    SELECT doc_id, first(heading ORDER BY column_no) AS heading
    FROM cells
    WHERE entry_no = 1 AND lower(heading) IN ('sr no.', 'sr.no', 'sno', 's.no', '#', 'row', 'line')
        AND doc_id IN (SELECT doc_id FROM {{row_count_reconciliation}} WHERE status = 'short')
    GROUP BY doc_id
), shown AS (
    SELECT doc_id, first(value ORDER BY position) AS value
    FROM (
        SELECT doc_id, item_no, generate_subscripts(map_keys(item), 1) AS position,
            unnest(map_keys(item)) AS name, unnest(map_values(item)) AS value
        FROM saved_items
    )
    WHERE value <> '' AND lower(name) IN ('sr no.', 'sr.no', 'sno', 's.no', '#', 'row', 'line', 'invoice number')
    GROUP BY doc_id, item_no
), serials AS (
    SELECT DISTINCT doc_id, heading, value FROM cells JOIN headings USING (doc_id, heading) WHERE value <> ''
)
SELECT doc_id, heading AS serial_heading, count(*) AS missing_count,
    string_agg(value, ', ' ORDER BY value) AS missing_serials
FROM serials ANTI JOIN shown USING (doc_id, value)
GROUP BY ALL
