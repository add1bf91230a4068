WITH polls AS ({{numbered_polls}}),
aboard AS ({{people_aboard}}),
aboard_before AS (SELECT * REPLACE (poll_no + 1 AS poll_no) FROM aboard),
moves AS (
    SELECT *, 'boarded' AS change FROM (FROM aboard EXCEPT FROM aboard_before)
    UNION ALL
    SELECT *, 'left' FROM (FROM aboard_before EXCEPT FROM aboard)
)
SELECT request_id, name, craft, source_id, fetched_at, change
FROM moves
JOIN polls USING (source_id, poll_no)
WHERE poll_no > 1
