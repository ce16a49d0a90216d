WITH contents AS (
    SELECT doc_id, string_agg(line, E'\n' ORDER BY position) AS content
    FROM {{_lines}}
    WHERE line <> '' AND NOT regexp_matches(line, '^(--- PAGE|https://|\d+/\d+/\d+,|[Pp]age \d+( of |/)\d+$)')
    GROUP BY doc_id
)
SELECT doc_id, first_value(doc_id) OVER by_arrival AS original_doc_id,
    CASE WHEN text = first_value(text) OVER by_arrival THEN 'copy' ELSE 'reprint' END AS repeat_kind,
    count(*) OVER (PARTITION BY content) AS group_size
FROM contents JOIN advice_texts USING (doc_id)
WINDOW by_arrival AS (PARTITION BY content ORDER BY received_at, doc_id)
QUALIFY doc_id <> original_doc_id
