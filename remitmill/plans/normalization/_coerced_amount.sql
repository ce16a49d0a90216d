-- What is left of amount_text when only digits, dots and minus signs are kept, if that is a number.
TRY_CAST(regexp_extract(regexp_replace(amount_text, '[^0-9.-]', '', 'g'), '^-?(\d+\.?\d*|\.\d+)$') AS DOUBLE)
