SELECT source_id,
       count(*) AS polls,
       count(*) FILTER (fault = 'fetch_failed') AS fetch_failed,
       count(*) FILTER (fault = 'bad_json') AS bad_json,
       count(*) FILTER (fault = 'missing_key') AS missing_key,
       sum(len(people))::BIGINT AS people_listed,
       sum(CASE WHEN fault IS NULL THEN 0 ELSE len(people) END)::BIGINT AS people_from_fallback
FROM ({{polled_rosters}})
GROUP BY source_id
