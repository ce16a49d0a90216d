SELECT call_id, doc_id,
    CASE WHEN status_code = 429 THEN 2 WHEN status_code IS NULL OR status_code BETWEEN 500 AND 599 THEN 3 ELSE 1 END
        AS call_count,
    if(status_code = 429, 200, status_code) AS status_code,
    if(status_code = 429, '{}', body) AS body,
    if(status_code IN (200, 429), 'answered', 'failed') AS outcome,
    0 AS breach_count
FROM direct_replies
