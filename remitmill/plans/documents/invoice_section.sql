WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, substr(whole, nullif(strpos(whole, 'Invoice Number:'), 0)) AS rest
    FROM advice_texts
), ends AS (
    SELECT *, nullif(strpos(rest, 'https://mail.'), 0) AS footer,
        least(footer, nullif(strpos(rest, 'CONFIDENTIAL'), 0), nullif(strpos(rest, 'Email Footer'), 0)) AS nearest
    FROM texts
)
SELECT doc_id,
    coalesce(trim(coalesce(left(rest, nearest - 1), rest), E' \t\r\n'), whole) AS section,
    coalesce(trim(left(rest, footer - 1), E' \t\r\n'), left(whole, 1500)) AS footer_section,
    coalesce(CASE WHEN contains(whole, 'Invoice description') THEN left(rest, 1500) END, left(whole, 2000))
        AS fixed_section
FROM ends
