-- Each poll with its own roster, or else the fallback.
SELECT source_id, request_id, fetched_at,
       CASE WHEN fault IS NULL THEN number
            ELSE (SELECT count(*) FROM roster_fallback)::INT END AS number,
       CASE WHEN fault IS NULL THEN people
            ELSE (SELECT coalesce(list({'craft': craft, 'name': name} ORDER BY pos), [])
                  FROM roster_fallback) END AS people,
       fault
FROM ({{parsed_polls}})
