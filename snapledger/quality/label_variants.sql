WITH spellings AS (
    SELECT column_name, spelling,
           lower(trim(regexp_replace(spelling, '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ')) AS folded,
           count(*) AS record_count
    FROM stored_transactions
    UNPIVOT (spelling FOR column_name IN (product_category, payment_method, shipping_country))
    GROUP BY column_name, spelling
)
SELECT column_name, spelling, folded,
       first_value(spelling) OVER (
           PARTITION BY column_name, folded ORDER BY record_count DESC, spelling
       ) AS preferred,
       record_count
FROM spellings
WHERE folded <> ''
