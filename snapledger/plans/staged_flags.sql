SELECT is_returned AS flag_text,
       coalesce(lower(trim(is_returned, ' ')) = 'true', false) AS is_returned,
       count(*) AS record_count
FROM ({{csv_records}})
GROUP BY 1, 2
