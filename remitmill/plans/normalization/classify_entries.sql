WITH entries AS {{_plain_entries}}
SELECT * FROM {{_classified}}
