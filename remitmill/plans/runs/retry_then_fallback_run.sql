WITH winners AS (
    SELECT doc_id, row_no, 'model' AS source, * EXCLUDE (doc_id, row_no)
    FROM {{_model_rows}}
    WHERE try_no IN (0, 1, 2)
    QUALIFY try_no = min(try_no) OVER (PARTITION BY doc_id)
), scanned AS (
    WITH advice_texts AS (
        SELECT * FROM {{assemble_documents}}
        SEMI JOIN {{_readable_pdfs}} USING (doc_id)
        ANTI JOIN winners USING (doc_id)
    )
    SELECT doc_id, match_no AS row_no, 'fallback' AS source, payment_advice_no AS payment_advice_number, customer_name,
        doc_type AS entry_type, TRY_CAST(amount_paid AS DOUBLE) AS amount_settled, invoice_number
    FROM {{fallback_invoice_scan}} JOIN {{header_metadata}} USING (doc_id)
    WHERE scan_mode = 'repaired'
)
SELECT * FROM winners UNION ALL BY NAME SELECT * FROM scanned
