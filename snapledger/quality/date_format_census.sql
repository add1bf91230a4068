WITH readings AS (
    SELECT snapshot_id,
           coalesce(trim(transaction_date, ' '), '') AS text,
           {{real_day}} AS accepted,
           CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') AND NOT contains(text, '0000')
                THEN try_strptime(text, '%d/%m/%Y')::DATE END AS day_first
    FROM wire_transactions
)
SELECT snapshot_id,
       CASE WHEN text = '' THEN 'missing'
            WHEN accepted IS NOT NULL AND contains(text, '-') THEN 'iso'
            WHEN accepted <> day_first THEN 'ambiguous'
            WHEN accepted IS NOT NULL THEN 'month_first'
            WHEN day_first IS NOT NULL THEN 'day_first'
            ELSE 'unreadable' END AS date_form,
       count(*) AS record_count,
       min(coalesce(accepted, day_first)) AS first_date,
       max(coalesce(accepted, day_first)) AS last_date
FROM readings
GROUP BY 1, 2
