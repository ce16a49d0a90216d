-- The key and the nine fields of every settled entry.
SELECT * EXCLUDE (payment_date, currency, processed_at) FROM {{_ledger}}
