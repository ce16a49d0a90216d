WITH neighbours AS (
    SELECT doc_id, position,
        regexp_extract(line, '^(.+) (\*?\(?\d[\d,]*\.\d\d\)?) (\d[\d,]*\.\d\d)$', ['head', 'paid', 'remaining'])
            AS middle,
        lag(line) OVER in_order AS above, lead(line) OVER in_order AS below,
        lag(line, 2, '') OVER in_order AS top, lead(line, 2, '') OVER in_order AS bottom
    FROM {{_lines}}
    WHERE line <> '' AND NOT regexp_matches(line, '^(--- PAGE|https://|\d+/\d+/\d+,)')
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY position)
), items AS (
    SELECT doc_id, position, [{{_signed_amount}} FOR amount_text IN [middle.paid, middle.remaining]] AS amounts,
        CASE
            WHEN regexp_full_match(above, '\d\d-[A-Z]{3}-') AND regexp_full_match(below, '\d{4}') THEN [
                split_part(middle.head, ' ', 1), above || below,
                substr(middle.head, nullif(strpos(middle.head, ' '), 0) + 1)]
            WHEN regexp_full_match(above, '.+ \d\d-[A-Z]{3}-') AND regexp_full_match(below, '.+ \d{4}') THEN [
                left(above, -8) || left(below, -5), right(above, 7) || right(below, 4), middle.head]
            WHEN regexp_full_match(above, '\d\d-[A-Z]{3}- .+') AND regexp_full_match(below, '\d{4} .+') THEN [
                top || middle.head || bottom, left(above, 7) || left(below, 4), right(above, -8) || right(below, -5)]
        END AS fields
    FROM neighbours
    WHERE middle.head <> ''
)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY position) AS INTEGER) AS line_no,
    fields[1] AS document_number, fields[2] AS invoice_date, fields[3] AS description,
    amounts[1] AS amount_paid, amounts[2] AS amount_remaining
FROM items
WHERE fields IS NOT NULL
