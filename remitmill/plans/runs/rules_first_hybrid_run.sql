WITH advice_texts AS MATERIALIZED (
    SELECT doc_id, text FROM {{assemble_documents}} SEMI JOIN {{_readable_pdfs}} USING (doc_id)
), by_rules AS MATERIALIZED (
    {{text_advices_to_entries}} UNION ALL {{letter_advices_to_entries}}
), proven AS MATERIALIZED (
    SELECT doc_id
    FROM by_rules JOIN (SELECT doc_id, payment_amount FROM {{global_metadata_by_rule}}) USING (doc_id)
    WHERE NOT is_payment
    GROUP BY doc_id
    HAVING bool_and(amount_settled IS NOT NULL AND coalesce(invoice_number, other_document_number, '') <> '')
        AND sum(CAST(amount_settled AS DECIMAL(28, 2))) = max(payment_amount)
), by_model AS MATERIALIZED (
    SELECT * FROM {{folder_to_csv_run}} ANTI JOIN proven USING (doc_id)
)
SELECT doc_id, row_no, 'model' AS source, * EXCLUDE (doc_id, row_no) FROM by_model
UNION ALL
SELECT doc_id, row_no, if(doc_id IN (FROM proven), 'rules', 'unproven'), * EXCLUDE (doc_id, row_no, is_payment)
FROM by_rules ANTI JOIN by_model USING (doc_id)
