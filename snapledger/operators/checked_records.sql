-- wire_transactions in stored form.
WITH wire AS (SELECT * EXCLUDE (fetched_at) FROM wire_transactions)
{{stored_form}}
