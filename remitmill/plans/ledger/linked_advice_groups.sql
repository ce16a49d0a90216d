-- By brute force: all linked pairs, and everything that each document reaches through them.
WITH RECURSIVE mentions AS (
    SELECT DISTINCT doc_id, vendor_name, invoice FROM {{_invoice_rows}} WHERE vendor_name <> ''
), links AS (
    SELECT DISTINCT a.doc_id AS here, b.doc_id AS there FROM mentions a JOIN mentions b USING (vendor_name, invoice)
), reach(doc_id, reached) AS (
    SELECT DISTINCT doc_id, doc_id FROM settled_entries
    UNION
    SELECT doc_id, there FROM reach JOIN links ON here = reached
)
SELECT doc_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY doc_id
