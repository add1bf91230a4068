-- The records of the requests whose last attempt succeeded.
WITH pages AS (SELECT * FROM ({{last_attempts}}) WHERE delivered)
SELECT * FROM ({{json_records}})
