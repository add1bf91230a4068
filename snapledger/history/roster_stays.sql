WITH polls AS ({{numbered_polls}}),
islands AS (
    SELECT *,
           poll_no - row_number() OVER (PARTITION BY source_id, name, craft ORDER BY poll_no)
           AS island
    FROM ({{people_aboard}})
    JOIN polls USING (source_id, poll_no)
)
SELECT source_id, name, craft,
       row_number() OVER (PARTITION BY source_id, name, craft ORDER BY island)::INT AS stay_no,
       min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen,
       count(*) AS polls,
       bool_or(poll_no = last_poll_no) AS ongoing
FROM islands
GROUP BY source_id, name, craft, island
