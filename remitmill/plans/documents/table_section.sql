SELECT doc_id,
    CAST(list_min([
        nullif(strpos(text, marker), 0) - 1
        FOR marker IN ['Invoice Number', 'Invoice #', 'Invoice Date', 'Amount Paid', 'Remaining']
    ]) AS INTEGER) AS marker_offset,
    substr(coalesce(text, ''), greatest(0, marker_offset - 500) + 1) AS section
FROM advice_texts
