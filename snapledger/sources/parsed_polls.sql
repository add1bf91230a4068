-- Each poll once, with its envelope and, unless it is usable, its fault.
SELECT request_id, source_id, fetched_at,
       CASE WHEN json_type(envelope, 'number') LIKE '%INT'
            THEN TRY_CAST(envelope ->> 'number' AS INT) END AS number,
       CASE WHEN json_type(envelope, 'people') = 'ARRAY' THEN [
           {'craft': person ->> 'craft', 'name': person ->> 'name'}
           FOR person IN json_extract(envelope, '$.people[*]')
       ] END AS listed,
       [CASE WHEN json_type(envelope, '$.people[*]')[place] = 'OBJECT' THEN person END
        FOR person, place IN listed] AS people,
       CASE WHEN status IS NULL OR status >= 400 THEN 'fetch_failed'
            WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN number IS NULL OR people IS NULL THEN 'missing_key' END AS fault
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS envelope FROM roster_responses)
