WITH labelled AS (
    SELECT *, lower(regexp_extract(line, '^[ -9;-~]*:')) AS label,
        nullif(trim(substr(line, strpos(line, ':') + 1), E' \t\r'), '') AS rest, rest AS amount_text,
        regexp_extract(line, '<([!-;=?-~]+@[!-;=?-~]+)>', 1) AS address
    FROM {{_lines}}
), found AS (
    SELECT doc_id,
        first(address ORDER BY position)
            FILTER (address <> '' AND (label = 'from:' OR contains(line, ' via '))) AS sendor_mail,
        first(rest ORDER BY position) FILTER (label = 'reply-to:') AS original_sendor_mail,
        first(rest ORDER BY position) FILTER (label IN ('payment made to:', 'paid to:', 'payee:')) AS vendor_name,
        coalesce(
            first(rest ORDER BY position) FILTER (label IN ('customer name:', 'client name:')),
            first(trim(split_part(line, ' issued ', 1), E' \t\r') ORDER BY position) FILTER (contains(line, ' issued '))
        ) AS customer_name,
        max({{_signed_amount}}) FILTER (label IN ('payment amount:', 'total:', 'net amount:')) AS largest,
        first(rest ORDER BY position) FILTER (
            label IN ('payment number:', 'payment no.:', 'payment reference:', 'utr:', 'bank ref:')
        ) AS payment_utr,
        first(rest ORDER BY position) FILTER (label IN ('payment number:', 'payment no.:')) AS payment_number
    FROM labelled
    GROUP BY doc_id
)
SELECT doc_id, payment_advice_no AS payment_advice_number, sendor_mail, original_sendor_mail, vendor_name,
    found.customer_name, payment_date, CASE WHEN largest > 0 THEN largest END AS payment_amount,
    payment_utr, payment_number
FROM {{header_metadata}} LEFT JOIN found USING (doc_id)
