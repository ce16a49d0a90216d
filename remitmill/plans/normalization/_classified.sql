-- From the relation "entries", each entry's type and its number in the right field.
SELECT doc_id, entry_no,
    CASE
        WHEN regexp_matches(concat(number, ' ', description), '(?i)bdpo|co-op|coop|marketing') THEN 'BDPO'
        WHEN number ILIKE '%-tds-%' THEN 'TDS'
        WHEN regexp_matches(description, '(?i)debit|return|damage|rtv') THEN 'Debit note'
        WHEN regexp_matches(description, '(?i)payment|receipt') THEN 'Bank receipt'
        ELSE 'Invoice'
    END AS entry_type,
    amount AS amount_settled,
    CASE WHEN entry_type <> 'Invoice' THEN number END AS other_document_number,
    CASE WHEN entry_type = 'Invoice' THEN number END AS invoice_number
FROM entries
