-- The records in the bodies of `pages`. Single quotes become double ones, and a body that is then no
-- JSON text as a whole is cut where its brackets first balance.
WITH requoted AS (
    SELECT snapshot_id, request_id, attempt,
           CASE WHEN json_valid(body) THEN body ELSE array_to_string([
               CASE WHEN piece LIKE '''%'''
                    THEN '"' || replace(replace(piece[2:-2], '\''', ''''), '"', '\"') || '"'
                    ELSE piece END
               FOR piece IN regexp_extract_all(
                   body, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+|.'
               )
           ], '') END AS body
    FROM pages
),
tokens AS (
    SELECT request_id, attempt, unnest(list) AS token, generate_subscripts(list, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(body, '(?s)"(?:[^"\\]|\\.)*"|[^"\[\]{}]+|.') AS list
        FROM requoted
        WHERE NOT json_valid(body)
    )
),
depths AS (
    SELECT request_id, attempt, token,
           sum(length(token)) OVER so_far AS cut,
           sum((token IN ('[', '{'))::INT - (token IN (']', '}'))::INT) OVER so_far AS depth
    FROM tokens
    WINDOW so_far AS (PARTITION BY request_id, attempt ORDER BY place)
),
cuts AS (
    SELECT request_id, attempt, min(cut)::BIGINT AS cut
    FROM depths
    WHERE depth = 0 AND token IN (']', '}')
    GROUP BY ALL
),
parsed AS (
    SELECT snapshot_id, request_id, attempt,
           TRY_CAST(left(body, coalesce(cut, length(body))) AS JSON) AS value,
           CASE json_type(value)
               WHEN 'OBJECT' THEN [value]
               WHEN 'ARRAY' THEN json_extract(value, '$[*]')
           END AS elements,
           coalesce(len([e FOR e IN elements IF json_type(e) = 'OBJECT']) < len(elements), true)
           AS malformed
    FROM requoted
    LEFT JOIN cuts USING (request_id, attempt)
    WHERE regexp_matches(body, '[^ \t\r\n]')
),
records AS (
    SELECT snapshot_id, request_id, attempt, generate_subscripts(elements, 1) - 1 AS pos,
           malformed, unnest(elements) AS record
    FROM parsed
    WHERE NOT malformed
    UNION ALL
    SELECT snapshot_id, request_id, attempt, 0, malformed, NULL FROM parsed WHERE malformed
)
SELECT * REPLACE (pos::INT AS pos),
       record ->> 'transaction_id' AS transaction_id,
       CASE WHEN json_type(record, 'user_id') LIKE '%INT'
            THEN TRY_CAST(record ->> 'user_id' AS INT) END AS user_id,
       record ->> 'product_id' AS product_id,
       record ->> 'product_category' AS product_category,
       CASE WHEN json_type(record, 'quantity') LIKE '%INT'
            THEN TRY_CAST(record ->> 'quantity' AS INT) END AS quantity,
       CASE WHEN json_type(record, 'price_per_unit') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (record ->> 'price_per_unit')::DOUBLE END AS price_per_unit,
       record ->> 'payment_method' AS payment_method,
       record ->> 'transaction_date' AS transaction_date,
       record ->> 'shipping_country' AS shipping_country,
       CASE WHEN json_type(record, 'is_returned') = 'BOOLEAN'
            THEN (record ->> 'is_returned') = 'true' END AS is_returned,
       CASE WHEN json_type(record, 'total_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (record ->> 'total_price')::DOUBLE END AS total_price
FROM records
