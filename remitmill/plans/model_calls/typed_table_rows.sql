WITH projected AS (
    SELECT call_id, row_no, names,
        [
            CASE
                WHEN json_type(element, '$.' || name) = 'VARCHAR' THEN element ->> name
                WHEN json_type(element) = 'OBJECT' AND NOT list_contains(json_keys(element), name) THEN ''
            END
            FOR name IN names
        ] AS fields
    FROM (
        SELECT *, ['invoice_number', 'invoice_date', 'description', 'amount', 'amount_paid', 'currency'] AS names
        FROM {{_invoice_elements}}
    )
)
SELECT call_id, row_no, fields[1] AS invoice_number, fields[2] AS invoice_date, fields[3] AS description,
    fields[4] AS amount, fields[5] AS amount_paid, fields[6] AS currency,
    coalesce(array_to_string(list_filter(names, lambda name, i: fields[i] IS NULL), ','), '') AS bad_fields,
    list_count(fields) = 6 AS is_valid
FROM projected
