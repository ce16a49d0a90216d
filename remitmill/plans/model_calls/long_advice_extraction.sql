WITH entries AS {{_text_entries}}
SELECT * FROM {{_classified}}
