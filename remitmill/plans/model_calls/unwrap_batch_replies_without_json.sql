-- The spelling of item_json is Spark's own, so the tests check that column by parsing it.
SELECT doc_id, try_no, batch_no, attempt, CAST(item_no AS INTEGER) AS item_no, wrapper,
    coalesce(json_type(item) = 'OBJECT', false) AS is_object,
    CASE WHEN json_type(item, '$."Entry type"') = 'VARCHAR' THEN item ->> 'Entry type' END AS entry_type,
    CASE WHEN json_type(item, '$."Invoice number"') = 'VARCHAR' THEN item ->> 'Invoice number' END AS invoice_number
FROM (SELECT *, generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM {{_batch_items}})
