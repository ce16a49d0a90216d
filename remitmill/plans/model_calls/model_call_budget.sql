WITH tries AS (
    SELECT doc_id, count(*) AS try_count, CAST(sum((len(entries) + 4) // 5) AS BIGINT) AS due_batches,
        count(*) FILTER (try_no > 0) AS retries, sum(length(content)) AS chars
    FROM {{_extraction_values}}
    GROUP BY doc_id
), batches AS (
    SELECT doc_id, count(*) AS calls, count(*) FILTER (attempt > 0) AS retries, sum(length(content)) AS chars
    FROM (SELECT DISTINCT * FROM batch_replies)
    GROUP BY doc_id
)
SELECT doc_id, try_count, due_batches,
    try_count + due_batches AS least_calls, try_count + 3 * due_batches AS most_calls,
    try_count + coalesce(calls, 0) AS actual_calls, tries.retries + coalesce(batches.retries, 0) AS retry_calls,
    CAST(coalesce(tries.chars, 0) + coalesce(batches.chars, 0) AS BIGINT) AS reply_chars
FROM tries LEFT JOIN batches USING (doc_id)
