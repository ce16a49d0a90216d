SELECT entry_type, count(*) AS entry_count,
    CAST(row_number() OVER (ORDER BY count(*) DESC, entry_type) AS INTEGER) AS frequency_rank
FROM {{_ledger}}
WHERE entry_type IS NOT NULL
GROUP BY entry_type
