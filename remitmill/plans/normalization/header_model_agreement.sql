WITH pairs AS (
    SELECT doc_id, unnest(['advice_number', 'payment_date', 'customer', 'customer_as_vendor']) AS comparison,
        unnest([
            [header.payment_advice_no, global_metadata.payment_advice_number],
            [header.payment_date, global_metadata.payment_date],
            [header.customer_name, global_metadata.customer_name],
            [header.customer_name, global_metadata.vendor_name]
        ]) AS pair
    FROM saved_structures
), folded AS (
    SELECT doc_id, comparison, [nullif(trim({{_ascii_upper}}, E' \t\r\n'), '') FOR mixed_case IN pair] AS side
    FROM pairs
)
SELECT comparison,
    count(doc_id) FILTER (side[1] = side[2]) AS agree_count,
    count(doc_id) FILTER (side[1] <> side[2]) AS differ_count,
    count(side[1]) FILTER (side[2] IS NULL) AS header_only_count,
    count(side[2]) FILTER (side[1] IS NULL) AS model_only_count,
    count(doc_id) FILTER (side[1] IS NULL AND side[2] IS NULL) AS neither_count
FROM (SELECT unnest(['advice_number', 'payment_date', 'customer', 'customer_as_vendor']) AS comparison)
LEFT JOIN folded USING (comparison)
GROUP BY comparison
