WITH booked AS (
    SELECT doc_id, customer_name, {{_ascii_upper}} AS currency, strftime({{_payment_day}}, '%Y-%m') AS payment_month,
        coalesce(amount_settled, 0) AS amount,
        CASE
            WHEN entry_type IN ('BDPO', 'Bank receipt') AND amount_settled > 0 THEN 'payment'
            WHEN entry_type IN ('Invoice', 'TDS', 'BDPO', 'Debit note') THEN entry_type
            ELSE 'other'
        END AS account
    FROM (SELECT * EXCLUDE (currency), currency AS mixed_case FROM {{_ledger}})
), months AS (
    SELECT customer_name, currency, payment_month, count(DISTINCT doc_id) AS document_count,
        CAST(sum(if(account = 'Invoice', amount, 0)) AS DECIMAL(28, 2)) AS invoiced,
        CAST(sum(if(account = 'TDS', amount, 0)) AS DECIMAL(28, 2)) AS tds,
        CAST(sum(if(account = 'BDPO', amount, 0)) AS DECIMAL(28, 2)) AS bdpo,
        CAST(sum(if(account = 'Debit note', amount, 0)) AS DECIMAL(28, 2)) AS debit_notes,
        CAST(sum(if(account = 'other', amount, 0)) AS DECIMAL(28, 2)) AS other_amount,
        CAST(invoiced + tds + bdpo + debit_notes + other_amount AS DECIMAL(28, 2)) AS net,
        CAST(sum(if(account = 'payment', amount, 0)) AS DECIMAL(28, 2)) AS payments
    FROM booked
    GROUP BY customer_name, currency, payment_month
)
SELECT *,
    CASE WHEN payment_month IS NOT NULL THEN
        CAST(sum(net) OVER (PARTITION BY customer_name, currency ORDER BY payment_month NULLS LAST) AS DECIMAL(28, 2))
    END AS running_net
FROM months
