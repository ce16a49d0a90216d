-- The files that a folder run works on.
SELECT * FROM advice_files WHERE path LIKE '%.pdf' AND read_error IS NULL
