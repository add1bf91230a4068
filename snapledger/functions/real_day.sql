-- Expression: the real day that the text in transaction_date spells, or null.
CAST(CASE
    WHEN contains(transaction_date, '0000') THEN NULL
    WHEN regexp_full_match(transaction_date, ' *\d{4}-\d\d-\d\d *')
        THEN try_strptime(trim(transaction_date, ' '), '%Y-%m-%d')
    WHEN regexp_full_match(transaction_date, ' *\d\d?/\d\d?/\d{4} *')
        THEN try_strptime(trim(transaction_date, ' '), '%m/%d/%Y')
END AS DATE)
