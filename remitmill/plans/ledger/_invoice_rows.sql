-- The entries that pay an invoice or withhold tax on it, with that invoice.
SELECT *, coalesce(nullif(invoice_number, ''), nullif(other_document_number, '')) AS number,
    CASE entry_type WHEN 'Invoice' THEN number WHEN 'TDS' THEN regexp_extract(number, '(?s)^(.*?)-TDS-', 1) END
        AS invoice
FROM {{_ledger}}
WHERE invoice <> ''
