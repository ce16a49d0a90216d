WITH lines AS (
    SELECT doc_id, source, position, line, trim(line, E' \t\r\n') AS content
    FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS position
        FROM documents
    )
),
totals AS (SELECT source, count(*) AS host_pages FROM documents GROUP BY source),
boilerplate AS (
    SELECT source, content, true AS doomed
    FROM lines JOIN totals USING (source)
    WHERE content <> ''
    GROUP BY source, content, host_pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / host_pages > 0.02
),
cleaned AS (
    SELECT doc_id, count(doomed) AS n_lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (doomed IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (source, content)
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines_removed, 0)::INTEGER AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
