WITH runs AS (
    SELECT run_id, doc_id, provider,
        any_value(seconds) FILTER (stage = 'pdf_extraction') AS pdf_extraction_s,
        any_value(seconds) FILTER (stage = 'table_extraction') AS table_extraction_s,
        any_value(seconds) FILTER (stage = 'normalize') AS normalize_s,
        pdf_extraction_s + table_extraction_s + normalize_s AS total_s,
        CAST(coalesce(any_value(record_count) FILTER (stage = 'normalize'), 0) AS BIGINT) AS record_count
    FROM (SELECT *, if(isfinite(duration_s) AND duration_s >= 0, duration_s, NULL) AS seconds FROM stage_timings)
    GROUP BY run_id, doc_id, provider
)
SELECT *, max(record_count) OVER same_document - record_count AS records_behind,
    total_s / nullif(min(total_s) OVER same_document, 0) AS slowdown
FROM runs
WINDOW same_document AS (PARTITION BY doc_id)
