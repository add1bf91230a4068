SELECT request_id, (place - 1)::INT AS pos, person.craft, person.name, 'Hello! :)' AS greeting
FROM (
    SELECT request_id, generate_subscripts(people, 1) AS place, unnest(people) AS person
    FROM ({{parsed_polls}})
    WHERE fault IS NULL
)
