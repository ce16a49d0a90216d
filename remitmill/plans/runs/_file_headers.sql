-- The header fields of each file's assembled text.
WITH advice_texts AS {{assemble_documents}}
SELECT * FROM {{header_metadata}}
