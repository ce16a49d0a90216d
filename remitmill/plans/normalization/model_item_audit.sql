WITH sources AS {{_plain_entries}}, items AS (
    SELECT doc_id, item_no, coalesce(entry_type, '') AS kind, amount_settled, payment_reference,
        nullif(trim(invoice_number, E' \t\r\n'), '') AS invoice,
        nullif(trim(other_document_number, E' \t\r\n'), '') AS other, coalesce(invoice, other) AS number
    FROM {{enforce_final_schema}} LEFT JOIN {{resolve_payment_info}} USING (doc_id)
), flagged AS (
    SELECT doc_id, item_no, number AS document_number,
        bool_or(kind NOT IN ('Invoice', 'TDS', 'BDPO', 'Debit note', 'Bank receipt')) AS unknown_type,
        bool_or(
            kind = 'Invoice' AND other IS NOT NULL
            OR kind IN ('TDS', 'BDPO', 'Debit note', 'Bank receipt') AND invoice IS NOT NULL
        ) AS misrouted,
        bool_or(number IS NOT NULL AND entry_no IS NULL AND number IS DISTINCT FROM payment_reference)
            AS unknown_number,
        count(amount) > 0 AND coalesce(min(abs(amount_settled - CAST(amount AS DOUBLE))) >= 0.005, true)
            AS amount_changed
    FROM items LEFT JOIN sources USING (doc_id, number)
    GROUP BY ALL
)
SELECT * FROM flagged WHERE unknown_type OR misrouted OR unknown_number OR amount_changed
