WITH sheet AS (
    SELECT *, max(coalesce(len(cells), 0)) OVER (PARTITION BY doc_id) AS column_count
    FROM (SELECT DISTINCT * FROM sheet_rows)
), shown AS (
    SELECT doc_id, row_no, column_no, coalesce(cells[column_no], 'None') AS cell,
        max(length(cell)) OVER (PARTITION BY doc_id, column_no) AS width
    FROM (SELECT *, unnest(generate_series(1, column_count)) AS column_no FROM sheet)
), lines AS (
    SELECT doc_id, row_no, string_agg(repeat(' ', width - length(cell)) || cell, ' ' ORDER BY column_no) AS line
    FROM shown
    GROUP BY ALL
)
SELECT doc_id, CAST(count(*) AS INTEGER) AS line_count, CAST(max(column_count) AS INTEGER) AS column_count,
    string_agg(coalesce(line, ''), E'\n' ORDER BY row_no) AS text
FROM sheet LEFT JOIN lines USING (doc_id, row_no)
GROUP BY doc_id
