WITH totals AS (
    SELECT doc_id, ['wrapped', 'piped', 'blocks', 'letter'][min(layout)] AS layout, count(*) AS entry_count,
        count(*) - count(amount) AS unread_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS entries_total
    FROM (SELECT * FROM {{_text_entries}} UNION ALL SELECT * FROM {{_letter_entries}})
    GROUP BY doc_id
)
SELECT totals.*, payment_amount AS stated_amount, CAST(entries_total - stated_amount AS DECIMAL(28, 2)) AS difference,
    CASE
        WHEN stated_amount IS NULL THEN 'no_stated_amount'
        WHEN difference = 0 THEN 'balanced'
        WHEN unread_count > 0 THEN 'unread_amounts'
        ELSE 'unbalanced'
    END AS status
FROM totals JOIN {{global_metadata_by_rule}} USING (doc_id)
