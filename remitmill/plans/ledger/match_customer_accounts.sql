-- By brute force. DuckDB counts edits in bytes, so each other character first becomes one that no name holds.
WITH spellings AS (
    SELECT mixed_case AS customer_name,
        nullif(trim(regexp_replace({{_ascii_upper}}, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS name
    FROM (SELECT customer_name AS mixed_case FROM settled_entries UNION SELECT customer_name FROM customer_accounts)
), wide AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(name, '[^\x00-\x7f]')) AS letter FROM spellings)
), plain AS (
    SELECT customer_name, translate(name, letters, 'abcdefghijklmnopqrstuvwxyz') AS name FROM spellings, wide
), printed AS (
    SELECT customer_name, name, count(*) AS entry_count FROM {{_ledger}} JOIN plain USING (customer_name) GROUP BY ALL
), closest AS (
    SELECT p.customer_name, customer_id, levenshtein(p.name, a.name) AS edits
    FROM printed p, (SELECT * FROM customer_accounts JOIN plain USING (customer_name)) a
    WHERE edits <= 2
    QUALIFY edits = min(edits) OVER (PARTITION BY p.customer_name)
)
SELECT customer_name, entry_count, min(customer_id) AS customer_id, CAST(min(edits) AS INTEGER) AS edit_distance,
    CAST(count(customer_id) AS INTEGER) AS tied_accounts
FROM printed LEFT JOIN closest USING (customer_name)
GROUP BY ALL
