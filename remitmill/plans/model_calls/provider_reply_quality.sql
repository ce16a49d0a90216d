SELECT provider, strftime(replied_at, '%Y-%m') AS reply_month, count(*) AS reply_count,
    count(*) - count(content) AS failed_count,
    count(content) FILTER (shape = 'invalid') AS invalid_count,
    count(*) FILTER (shape <> 'invalid' AND len(entries) = 0) AS empty_count,
    count(*) FILTER (len(entries) > 0 AND (fenced OR shape = 'list')) AS recovered_count,
    count(*) FILTER (len(entries) > 0 AND NOT fenced AND shape = 'object') AS clean_count,
    (recovered_count + clean_count) / reply_count AS usable_share,
    CAST(sum(len(entries)) AS BIGINT) AS entry_count
FROM {{_extraction_values}}
GROUP BY provider, reply_month
