-- The JSON column element as a map from name to text, if it is an object.
CASE WHEN json_type(element) = 'OBJECT' THEN map(
    json_keys(element), [{{_scalar_text}} FOR scalar IN json_extract(element, '$.*')]
) END
