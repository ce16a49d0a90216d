WITH identified AS (
    SELECT *, coalesce(nullif(invoice_number, ''), nullif(other_document_number, '')) AS document_number
    FROM {{_ledger}}
    WHERE customer_name <> '' AND payment_advice_number <> ''
), versions AS (
    SELECT customer_name, payment_advice_number, list(doc_id ORDER BY moment DESC, doc_id DESC) AS documents
    FROM (SELECT customer_name, payment_advice_number, doc_id, max(processed_at) AS moment FROM identified GROUP BY ALL)
    GROUP BY ALL
)
SELECT customer_name, payment_advice_number, documents[2] AS previous_doc_id, documents[1] AS current_doc_id,
    entry_type, document_number,
    CAST(coalesce(sum(amount_settled) FILTER (doc_id = documents[2]), 0) AS DECIMAL(28, 2)) AS previous_amount,
    CAST(coalesce(sum(amount_settled) FILTER (doc_id = documents[1]), 0) AS DECIMAL(28, 2)) AS current_amount,
    CASE
        WHEN bool_and(doc_id = documents[1]) THEN 'added'
        WHEN bool_and(doc_id = documents[2]) THEN 'removed'
        WHEN previous_amount <> current_amount THEN 'amount_changed'
    END AS change
FROM identified JOIN versions USING (customer_name, payment_advice_number)
WHERE len(documents) > 1 AND doc_id IN (documents[1], documents[2])
GROUP BY customer_name, payment_advice_number, documents, entry_type, document_number
HAVING change IS NOT NULL
