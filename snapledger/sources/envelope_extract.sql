SELECT request_id, number, people, len(people)::INT AS listed, fault AS fallback_reason
FROM ({{polled_rosters}})
