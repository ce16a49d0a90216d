WITH barred AS (
    SELECT doc_id, position, regexp_matches(line, '[0-9]') AS is_row,
        [trim(cell, E' \t\r') FOR cell IN string_split(line, '|')] AS cells
    FROM {{_lines}}
    WHERE contains(line, '|')
), table_rows AS (
    SELECT r.doc_id, row_number() OVER (PARTITION BY r.doc_id ORDER BY r.position) AS row_no,
        r.cells, h.cells AS headings
    FROM (SELECT * FROM barred WHERE is_row) r
    ASOF JOIN (SELECT * FROM barred WHERE NOT is_row) h ON r.doc_id = h.doc_id AND r.position > h.position
)
SELECT doc_id, CAST(row_no AS INTEGER) AS row_no, CAST(column_no AS INTEGER) AS column_no,
    headings[column_no] AS heading, cells[column_no] AS cell_text
FROM (SELECT *, generate_subscripts(headings, 1) AS column_no FROM table_rows)
