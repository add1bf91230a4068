WITH polls AS (
    SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS poll_date
    FROM ({{numbered_polls}})
    QUALIFY poll_no = max(poll_no) OVER (PARTITION BY source_id, poll_date)
)
SELECT source_id, poll_date, craft, count(*) AS aboard, number = len(people) AS count_agrees
FROM ({{people_aboard}})
JOIN polls USING (source_id, poll_no)
GROUP BY ALL
