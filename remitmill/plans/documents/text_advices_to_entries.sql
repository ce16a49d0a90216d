WITH entries AS {{_text_entries}}, advices AS {{_text_advices}}
SELECT * FROM {{_settled_rows}}
