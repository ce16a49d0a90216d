WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        length(regexp_extract(whole, '(?is)^(.*?)(Invoice Number|Document No|Ref No|Item|Description|Amount)', 1))
            AS lead
    FROM advice_texts
)
SELECT doc_id, CAST(CASE WHEN length(whole) > 16000 THEN greatest(0, lead - 300) ELSE 0 END AS INTEGER) AS start_offset,
    substr(whole, start_offset + 1, 16000) AS window_text,
    CAST(length(whole) - length(window_text) AS INTEGER) AS dropped_chars
FROM texts
