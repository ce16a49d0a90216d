WITH labelled AS (
    SELECT doc_id, position, regexp_extract(line, '^[^:]*:') AS label,
        nullif(trim(substr(line, strpos(line, ':') + 1), E' \t\r'), '') AS rest, rest AS amount_text
    FROM {{_lines}}
), blocks AS (
    SELECT *, count(*) FILTER (label = 'Invoice Number:' AND NOT contains(rest, ' '))
        OVER (PARTITION BY doc_id ORDER BY position) AS block
    FROM labelled
)
SELECT doc_id, CAST(block AS INTEGER) AS line_no, first(rest ORDER BY position) AS document_number,
    first(rest ORDER BY position) FILTER (label = 'Date:') AS invoice_date,
    first(rest ORDER BY position) FILTER (label = 'Description:') AS description,
    first({{_signed_amount}} ORDER BY position) FILTER (label = 'Amount Paid:') AS amount_paid,
    first({{_signed_amount}} ORDER BY position) FILTER (label = 'Amount Remaining:') AS amount_remaining
FROM blocks
WHERE block > 0
GROUP BY doc_id, block
