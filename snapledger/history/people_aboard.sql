-- The distinct, complete pairs of name and craft in each of `polls`.
SELECT DISTINCT source_id, poll_no, person.name, person.craft
FROM (SELECT source_id, poll_no, unnest(people) AS person FROM polls)
WHERE person.name IS NOT NULL AND person.craft IS NOT NULL
