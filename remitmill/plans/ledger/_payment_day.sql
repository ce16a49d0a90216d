-- The printed payment_date as a date, if it is one.
CASE
    WHEN regexp_full_match(payment_date, '\d\d[-/](\d\d|[A-Za-z]{3})[-/]\d{4}') AND right(payment_date, 4) <> '0000'
    THEN TRY(try_strptime(replace(payment_date, '/', '-'), ['%d-%m-%Y', '%d-%b-%Y']))
END
