WITH RECURSIVE ends AS (
    SELECT doc_id, batch_no, epoch_us(max(replied_at)) AS ended
    FROM (
        SELECT doc_id, try_no, batch_no, replied_at FROM batch_replies WHERE batch_no > 0
        UNION ALL
        SELECT doc_id, try_no, 0, replied_at FROM extraction_replies
    )
    WHERE try_no = 0
    GROUP BY ALL
),
calls AS MATERIALIZED (
    SELECT own.doc_id, row_number() OVER (PARTITION BY own.doc_id ORDER BY own.batch_no) AS place,
        greatest(own.ended - earlier.ended, 0) AS micros
    FROM ends AS own LEFT JOIN ends AS earlier ON earlier.doc_id = own.doc_id AND earlier.batch_no = own.batch_no - 1
    WHERE own.batch_no > 0
),
waves AS (
    SELECT DISTINCT doc_id, 0::BIGINT AS made, 0::BIGINT AS cut_off, 0::BIGINT AS spent FROM calls
    UNION ALL
    SELECT doc_id, made + count(*), cut_off + count(*) FILTER (micros > 60e6 - spent),
        (spent + sum(least(micros, 60e6 - spent)))::BIGINT
    FROM waves JOIN calls USING (doc_id)
    WHERE spent < 60e6 AND place > made
        AND place <= made + greatest(1, least(4 * made, (60e6 - spent) * made / nullif(spent, 0) + 1))
    GROUP BY doc_id, made, cut_off, spent
),
needs AS (SELECT doc_id, count(*) AS calls_due, sum(micros) AS needed FROM calls GROUP BY doc_id)
SELECT doc_id, calls_due, made AS calls_made, cut_off AS calls_cut_off, needed / 1e6 AS seconds_needed,
    spent / 1e6 AS seconds_paid, made = calls_due AND cut_off = 0 AND spent <= 60e6 AS in_time
FROM needs JOIN waves USING (doc_id)
QUALIFY made = max(made) OVER (PARTITION BY doc_id)
