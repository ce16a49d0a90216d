WITH serials AS (
    SELECT doc_id, entry_no, first(serial ORDER BY column_no) AS serial
    FROM (
        SELECT *, TRY_CAST(regexp_extract(value, '^[ \t\r\n]*(\d{1,9})[ \t\r\n]*$', 1) AS BIGINT) AS serial
        FROM {{_structure_cells}}
    )
    WHERE serial > 0 AND lower(heading) IN ('sr no.', 'sr.no', 'sno', 's.no', '#', 'row', 'line')
    GROUP BY ALL
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY doc_id ORDER BY serial) AS due FROM serials
)
SELECT doc_id, max(serial) AS highest_serial, max(serial) - max(due) AS missing_count,
    min(due) FILTER (due <> serial) AS first_missing, count(*) - max(due) AS repeated_count,
    max(entry_count) - count(*) AS unnumbered_count
FROM ranked JOIN (SELECT doc_id, len(financial_entries) AS entry_count FROM saved_structures) USING (doc_id)
GROUP BY doc_id
