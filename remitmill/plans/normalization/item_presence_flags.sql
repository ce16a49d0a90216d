SELECT doc_id, item_no,
    regexp_matches(concat(item['Invoice number'], item['Other document number']), '[^ \t\r\n]') AS has_document_number,
    amount_text IS NOT NULL AS has_amount,
    regexp_matches(coalesce(item['Entry type'], ''), '[^ \t\r\n]') AS has_entry_type
FROM {{_items}}
