-- The column json_text as JSON, or null. DuckDB alone would also accept trailing commas, NaN and Infinity.
CASE
    WHEN json_valid(json_text)
        AND NOT regexp_matches(regexp_replace(json_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
    THEN json_extract(json_text, '$')
END
