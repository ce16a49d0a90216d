-- Every settled entry once.
SELECT DISTINCT * FROM settled_entries
