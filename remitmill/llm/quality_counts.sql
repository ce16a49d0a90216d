WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS first_word,
           unnest(list_transform(range(1, len(words) - 6), lambda place: array_to_string(words[place:place + 7], ' '))) AS spelled
    FROM texts
),
repeated AS (SELECT doc_id, first_word FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_covered
    FROM (SELECT doc_id, unnest(range(first_word, first_word + 8)) AS word_no FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
