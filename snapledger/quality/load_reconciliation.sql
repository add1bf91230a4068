WITH feed AS (SELECT * REPLACE ({{real_day}} AS transaction_date) FROM ({{last_sent}})),
held AS (
    SELECT *
    FROM stored_transactions
    JOIN (SELECT DISTINCT snapshot_id, transaction_date FROM feed) USING (transaction_date)
),
paired AS (
    SELECT snapshot_id, transaction_date,
           feed.transaction_id IS NOT NULL AS in_feed,
           held.transaction_id IS NOT NULL AS in_table,
           feed.quantity IS DISTINCT FROM held.quantity
           OR coalesce(feed.is_returned, false) <> coalesce(held.is_returned, false) AS differs
    FROM feed
    FULL JOIN held USING (snapshot_id, transaction_date, transaction_id)
)
SELECT snapshot_id, transaction_date,
       count(*) FILTER (in_feed AND in_table) AS matched,
       count(*) FILTER (NOT in_table) AS only_in_feed,
       count(*) FILTER (NOT in_feed) AS only_in_table,
       count(*) FILTER (in_feed AND in_table AND differs) AS differing
FROM paired
GROUP BY snapshot_id, transaction_date
HAVING bool_or(in_table)
