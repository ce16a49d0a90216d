WITH saved_structures AS MATERIALIZED (
    SELECT doc_id, [{{_text_map}} FOR element IN entries] AS financial_entries,
        {'total_row_count': CASE
            WHEN json_type(value, '$.global_metadata.total_row_count') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(value ->> '$.global_metadata.total_row_count' AS BIGINT)
        END} AS global_metadata
    FROM {{_extraction_values}} SEMI JOIN {{_readable_pdfs}} USING (doc_id)
    WHERE try_no = 0 AND len(entries) > 0
), saved_items AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS item_no, {{_text_map}} AS item
    FROM (SELECT doc_id, unnest(items) AS element FROM {{_chosen_batches}})
), incomplete AS (
    SELECT doc_id, count(*) AS items
    FROM {{item_presence_flags}}
    WHERE NOT (has_document_number AND has_amount AND has_entry_type)
    GROUP BY doc_id
)
SELECT doc_id, original_count, final_count, stated_count, status, coalesce(items, 0) AS incomplete_items,
    identifier_heading, missing_ids, serial_heading, missing_serials
FROM {{row_count_reconciliation}}
LEFT JOIN incomplete USING (doc_id)
LEFT JOIN {{missing_identifiers}} USING (doc_id)
LEFT JOIN {{missing_serials}} USING (doc_id)
