WITH items AS MATERIALIZED (
    SELECT doc_id, item_no,
        coalesce(
            nullif(trim(item['Invoice number'], E' \t\r\n'), ''),
            nullif(trim(item['Other document number'], E' \t\r\n'), '')
        ) AS number,
        TRY_CAST(
            regexp_extract(regexp_replace(amount_text, '[^0-9.-]', '', 'g'), '^-?(\d+\.?\d*|\.\d+)$') AS DECIMAL(18, 2)
        ) AS amount,
        list_contains(string_split(dropped_items, ','), CAST(item_no AS VARCHAR)) AS is_dropped,
        list_contains(string_split(flipped_items, ','), CAST(item_no AS VARCHAR)) AS is_flipped
    FROM {{_items}} JOIN {{explain_total_mismatch}} USING (doc_id)
    WHERE fix_count IS NOT NULL
), touched AS (
    SELECT doc_id, number, abs(amount) AS size,
        list_sort(list(CASE WHEN is_flipped THEN -amount ELSE amount END) FILTER (NOT is_dropped)) AS mended
    FROM items GROUP BY doc_id, number, size HAVING bool_or(is_dropped OR is_flipped)
), entries AS (
    SELECT doc_id, coalesce(invoice_number, other_document_number) AS number, abs(amount_settled) AS size,
        list_sort(list(amount_settled)) AS printed
    FROM {{classify_entries}} GROUP BY ALL
), confirmed AS (
    SELECT doc_id FROM touched LEFT JOIN entries USING (doc_id, number, size)
    GROUP BY doc_id HAVING bool_and(coalesce(mended = printed, false))
)
SELECT doc_id, item_no, is_flipped,
    payment_advice_number, sendor_mail, original_sendor_mail, vendor_name, customer_name, entry_type,
    CASE WHEN is_flipped THEN -amount_settled ELSE amount_settled END AS amount_settled,
    other_document_number, invoice_number
FROM {{enforce_final_schema}} JOIN items USING (doc_id, item_no) JOIN confirmed USING (doc_id)
WHERE NOT is_dropped
