SELECT doc_id, try_no,
    json_type(value, '$.global_metadata') IS NULL AS metadata_defaulted,
    json_type(value, '$.financial_entries') IS NULL AS entries_defaulted,
    CASE
        WHEN entries_defaulted THEN 0
        WHEN json_type(value, '$.financial_entries') = 'ARRAY' THEN len(json_extract(value, '$.financial_entries[*]'))
    END AS entry_count,
    CASE
        WHEN metadata_defaulted THEN ''
        WHEN json_type(value, '$.global_metadata') = 'OBJECT'
            THEN coalesce(array_to_string(list_sort(list_distinct(json_keys(value, '$.global_metadata'))), ','), '')
    END AS metadata_keys
FROM {{_extraction_values}}
