WITH numbers AS (
    SELECT doc_id, number, bool_or(is_direct) AS in_one_step, bool_or(NOT is_direct) AS in_two_steps
    FROM (
        SELECT doc_id, true AS is_direct, trim(invoice_number, E' \t\r\n') AS number FROM {{direct_invoice_extraction}}
        UNION ALL
        SELECT doc_id, false, trim(invoice_number, E' \t\r\n') FROM {{folder_to_csv_run}}
        UNION ALL
        SELECT doc_id, false, trim(other_document_number, E' \t\r\n') FROM {{folder_to_csv_run}}
        WHERE (entry_type IN ('BDPO', 'Bank receipt') AND amount_settled > 0) IS NOT TRUE
    )
    WHERE number <> ''
    GROUP BY ALL
)
SELECT doc_id, count(*) FILTER (in_one_step AND in_two_steps) AS shared_numbers,
    count(*) FILTER (NOT in_two_steps) AS one_step_only, count(*) FILTER (NOT in_one_step) AS two_steps_only,
    shared_numbers / count(*) AS agreement
FROM numbers
GROUP BY doc_id
HAVING bool_or(in_one_step) AND bool_or(in_two_steps)
