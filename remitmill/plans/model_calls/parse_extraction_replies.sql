SELECT doc_id, try_no, shape, fenced, len(entries) AS entry_count,
    CASE WHEN shape = 'object' THEN len(list_distinct(json_keys(value, '$.global_metadata'))) ELSE 0 END
        AS metadata_key_count
FROM {{_extraction_values}}
