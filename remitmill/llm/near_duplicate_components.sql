WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda place: array_to_string(words[place:place + 2], ' '))) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT ours.doc_id, theirs.doc_id AS partner, count(*) AS common
    FROM shingles AS ours JOIN shingles AS theirs USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes AS ours USING (doc_id) JOIN sizes AS theirs ON partner = theirs.doc_id
    WHERE 100 * common >= 85 * (ours.n_shingles + theirs.n_shingles - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON other = links.doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
