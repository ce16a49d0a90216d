-- From the relation "cells", each entry's number, description and amount.
SELECT doc_id, entry_no, number, description, {{_signed_amount}} AS amount
FROM (
    SELECT doc_id, entry_no,
        first(cell ORDER BY column_no) FILTER (
            cell <> '' AND name IN ('invoice number', 'invoice #', 'doc no', 'document no', 'document', 'ref no')
        ) AS number,
        first(cell ORDER BY column_no)
            FILTER (cell <> '' AND name IN ('invoice description', 'description', 'type of document')) AS description,
        first(cell ORDER BY column_no)
            FILTER (cell <> '' AND name IN ('amount paid', 'amount', 'net amount')) AS amount_text
    FROM (SELECT *, lower(heading) AS name, trim(value, E' \t\r\n') AS cell FROM cells)
    GROUP BY doc_id, entry_no
)
