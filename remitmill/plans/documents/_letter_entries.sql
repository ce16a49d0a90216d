-- The entries that letters give in sentences, for texts without a table.
WITH sentences AS (
    SELECT doc_id, position,
        unnest(regexp_extract(
            line, '(?i)^for (?:note|invoice|inv)(?: (?:no|number)\b)?[ :.#-]*([^ ]+) \((.*?)\), (.*)',
            ['number', 'description', 'amount_text']
        ))
    FROM {{_lines}}
)
SELECT 4 AS layout, doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY position) AS entry_no, number, description,
    {{_signed_amount}} AS amount
FROM sentences ANTI JOIN {{_text_entries}} USING (doc_id)
WHERE number <> ''
