-- Without lookahead, a match's position is the summed length of the pieces that end in the matches before it.
WITH modes(scan_mode, number_pattern, amount_pattern) AS (
    VALUES
        ('original', '(?:INV|Invoice)[- ]?(?:No|Number)?[:\s]*([A-Z0-9/-]+)',
            '(?:Amount|Paid|Total)[:\s]*(?:Rs\.|₹|€|£)?\s*([0-9,.]+)'),
        ('repaired', '(?:Invoice|INV)[- ]?(?:No|Number)?[:\s]*([A-Z0-9/-]+)',
            '(?:Amount|Paid|Total)[:\s]*(?:Rs\.|₹|\$|€|£)?\s*([0-9,.]+)')
), pieces AS (
    SELECT doc_id, scan_mode, amount_pattern, generate_subscripts(wholes, 1) AS position,
        length(unnest(wholes)) AS size, length(unnest(gaps)) AS gap, unnest(numbers) AS invoice_number
    FROM (
        SELECT doc_id, scan_mode, amount_pattern, '(?is)(.*?)' || number_pattern AS piece,
            regexp_extract_all(text, piece, 0) AS wholes, regexp_extract_all(text, piece, 1) AS gaps,
            regexp_extract_all(text, piece, 2) AS numbers
        FROM advice_texts, modes
    )
), matches AS (
    SELECT *, CAST(sum(size) OVER (PARTITION BY doc_id, scan_mode ORDER BY position) - size + gap AS BIGINT) AS skipped
    FROM pieces
)
SELECT doc_id, scan_mode,
    CAST(row_number() OVER (PARTITION BY doc_id, scan_mode ORDER BY position) AS INTEGER) AS match_no, invoice_number,
    replace(nullif(regexp_extract(substr(text, skipped + 1, 200), '(?i)' || amount_pattern, 1), ''), ',', '')
        AS amount_paid,
    'Invoice' AS doc_type
FROM matches JOIN advice_texts USING (doc_id)
WHERE scan_mode = 'original' OR regexp_matches(invoice_number, '[0-9]')
