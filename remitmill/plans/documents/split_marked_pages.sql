WITH lines AS (
    SELECT doc_id, has_page_markers, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM (
        SELECT doc_id, regexp_matches(text, '--- PAGE |[Pp]age ') AS has_page_markers,
            regexp_extract_all(text, '[^\n]*\n|[^\n]+') AS lines
        FROM advice_texts
    )
), marked AS (
    SELECT *, TRY_CAST(regexp_extract(line, '^--- PAGE ([0-9]{1,9}) ---\n', 1) AS INTEGER) AS page_no FROM lines
), pieces AS (
    SELECT doc_id, piece_no, has_page_markers, max(page_no) AS page_no,
        coalesce(string_agg(line, '' ORDER BY position) FILTER (page_no IS NULL), '') AS body
    FROM (SELECT *, count(page_no) OVER (PARTITION BY doc_id ORDER BY position) AS piece_no FROM marked)
    GROUP BY ALL
)
SELECT doc_id, CAST(piece_no AS INTEGER) AS piece_no, page_no,
    CASE WHEN piece_no > 0 AND ends_with(body, E'\n\n') THEN left(body, -2) ELSE body END AS page_text,
    has_page_markers
FROM pieces
