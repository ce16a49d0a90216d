-- The text of the JSON column scalar, if it is a string or a number.
CASE WHEN json_type(scalar) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN scalar ->> '$' END
