SELECT snapshot_id,
       row_number() OVER (
           PARTITION BY snapshot_id ORDER BY transaction_id NULLS LAST, record_id
       )::INT AS place,
       * EXCLUDE (snapshot_id, fetched_at)
FROM wire_transactions
QUALIFY place <= 5
