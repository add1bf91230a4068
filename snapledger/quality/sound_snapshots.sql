-- The snapshots of `checked` with no invalid record and no repeated key.
SELECT snapshot_id
FROM checked
GROUP BY snapshot_id
HAVING bool_and(valid) AND count(*) = count(DISTINCT transaction_id)
