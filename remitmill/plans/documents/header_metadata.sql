WITH candidates AS (
    SELECT doc_id,
        [regexp_extract(text, '(?i)Payment[#\s]*(\d+)', 1),
         regexp_extract(text, '(?i)Payment[- ]?Advice[- ]?(?:No|Number)[.:\s]*(\d+)', 1),
         regexp_extract(text, '(?i)Advice[- ]?(?:No|Number)[.:\s]*(\d+)', 1),
         regexp_extract(text, '(?i)PA[- ]?(?:No|Number)[.:\s]*(\d+)', 1)] AS numbers,
        [regexp_extract(text, '(?i)Payment date:\s*(\d{2}-[A-Z]{3}-\d{4})', 1),
         regexp_extract(text, '(?i)Payment date:\s*(\d{2}/\d{2}/\d{4})', 1),
         regexp_extract(text, '(?i)Date:\s*(\d{2}[/-][A-Z]{3}[/-]\d{4})', 1),
         regexp_extract(text, '(?i)Date:\s*(\d{2}[/-]\d{2}[/-]\d{4})', 1)] AS dates,
        [regexp_extract(text, '(?i)Remittance Advice - (.+?) Payment#', 1),
         regexp_extract(text, '(?i)(?:Customer|Client)[- ]?(?:Name|ID):\s*(.+?)(?:\n|$)', 1),
         regexp_extract(text, '(?i)(?:Paid to|Payee):\s*(.+?)(?:\n|$)', 1)] AS customers,
        [regexp_extract(text, '(?i)Payment currency:\s*([A-Z]{3})', 1),
         regexp_extract(text, '(?i)Currency:\s*([A-Z]{3})', 1),
         regexp_extract(text, '(?i)Amount \(([A-Z]{3})\)', 1)] AS currencies
    FROM advice_texts
)
SELECT doc_id,
    [found FOR found IN numbers IF found <> ''][1] AS payment_advice_no,
    [found FOR found IN dates IF found <> ''][1] AS payment_date,
    [trim(found, E' \t\r\n') FOR found IN customers IF found <> ''][1] AS customer_name,
    [found FOR found IN currencies IF found <> ''][1] AS currency
FROM candidates
