WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), found AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term,
        1 + 1000000000 * CAST(count(*) + 2 AS HUGEINT) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM found
    GROUP BY lang, term
    HAVING count(DISTINCT doc) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS MATERIALIZED (
    SELECT lang, source, term, q, coalesce(occurrences, 0) AS n,
        1 + 1000000000 * CAST(n + 2 AS HUGEINT) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM sources
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS occurrences FROM found GROUP BY ALL) USING (lang, source, term)
), summands AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, 0 AS value
    FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source
    UNION ALL
    SELECT lang, a.source, 'pair', b.source, (a.p - b.p) * (a.p - b.p) // (a.p + b.p)
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT *, CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM (SELECT lang, source, part, item, CAST(sum(value) AS BIGINT) AS value FROM summands GROUP BY ALL)
QUALIFY part = 'pair' OR rank <= 10
