SELECT doc_id,
    printf(
        E'METADATA:\npayment_advice_no: %s\npayment_date: %s\ncustomer_name: %s\ncurrency: %s\n\nCONTENT:\n',
        coalesce(payment_advice_no, 'None'), coalesce(payment_date, 'None'),
        coalesce(customer_name, 'None'), coalesce(currency, 'None')
    ) || coalesce(text, '') AS prefixed_text
FROM advice_texts JOIN {{header_metadata}} USING (doc_id)
