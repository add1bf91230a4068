-- The usable polls, numbered in time order within their source.
SELECT *,
       row_number() OVER (PARTITION BY source_id ORDER BY fetched_at, request_id) AS poll_no,
       count(*) OVER (PARTITION BY source_id) AS last_poll_no
FROM ({{parsed_polls}})
WHERE fault IS NULL
