WITH totals AS (
    SELECT doc_id, count(*) AS entry_count, count(*) - count(amount) AS unread_count,
        CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS entries_total
    FROM {{_plain_entries}}
    GROUP BY doc_id
)
SELECT totals.*, abs({{_signed_amount}}) AS stated_amount,
    CAST(entries_total - stated_amount AS DECIMAL(28, 2)) AS difference,
    CASE
        WHEN stated_amount IS NULL THEN 'no_stated_amount'
        WHEN difference = 0 THEN 'balanced'
        WHEN unread_count > 0 THEN 'unread_amounts'
        ELSE 'unbalanced'
    END AS status
FROM totals JOIN (SELECT doc_id, global_metadata.payment_amount AS amount_text FROM saved_structures) USING (doc_id)
