WITH entries AS {{_letter_entries}}, advices AS {{_text_advices}}
SELECT * FROM {{_settled_rows}}
