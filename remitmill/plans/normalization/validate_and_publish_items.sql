WITH kept AS (
    SELECT * FROM {{enforce_final_schema}}
    QUALIFY row_number() OVER (PARTITION BY doc_id, invoice_number, entry_type, amount_settled ORDER BY item_no) = 1
), verdicts AS (
    SELECT doc_id,
        CASE
            WHEN bool_or(invoice_number IS NULL AND other_document_number IS NULL) THEN 'Missing document numbers'
            WHEN count(DISTINCT payment_advice_number) > 1 THEN 'Multiple payment advice numbers'
            WHEN round(sum(amount_settled), 2) < 0 THEN 'Negative total amount'
            WHEN count(amount_settled) = 0 THEN 'No valid amounts found'
        END AS failure
    FROM kept
    GROUP BY doc_id
)
SELECT *, failure IS NULL AS published FROM kept JOIN verdicts USING (doc_id)
