-- The first number in amount_text, in cents, negative with a parenthesis or a minus.
CAST(
    TRY_CAST(replace(regexp_extract(amount_text, '[0-9][0-9,]*(\.[0-9]+)?'), ',', '') AS DECIMAL(18, 2))
    * CASE WHEN contains(amount_text, '(') OR contains(amount_text, '-') THEN -1 ELSE 1 END
    AS DECIMAL(18, 2)
)
