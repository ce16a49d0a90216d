-- The result without a client, when the rules answer.
SELECT * EXCLUDE (is_payment) FROM {{structures_to_entries}}
