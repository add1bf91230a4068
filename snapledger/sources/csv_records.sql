-- The text records of staging_files. A file is cut into fields, each with what ends it.
WITH tokens AS (
    SELECT snapshot_id, file_id, unnest(list) AS token, generate_subscripts(list, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(content, '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,|\n|$)') AS list
        FROM staging_files
    )
),
pieces AS (
    SELECT *,
           regexp_extract(
               token, '^(?:"((?:[^"]|"")*)"?)?([^,\n]*?)(,|\r?\n|)$', ['quoted', 'plain', 'ending']
           ) AS piece
    FROM tokens
),
fields AS (
    SELECT *,
           replace(coalesce(piece.quoted, ''), '""', '"') || piece.plain AS value,
           count(CASE WHEN piece.ending <> ',' THEN 1 END) OVER (
               PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line_no
    FROM pieces
),
lines AS (
    SELECT snapshot_id, file_id, list(value ORDER BY place) AS cells,
           row_number() OVER (PARTITION BY file_id ORDER BY line_no)::INT - 1 AS record_no
    FROM fields
    GROUP BY snapshot_id, file_id, line_no
    HAVING bool_or(token <> piece.ending OR token = ',')
),
named AS (
    SELECT line.snapshot_id, file_id, line.record_no, unnest(header.cells) AS name,
           generate_subscripts(header.cells, 1) AS place, line.cells
    FROM lines AS line
    JOIN lines AS header USING (file_id)
    WHERE header.record_no = 0 AND line.record_no > 0
)
SELECT *
FROM (
    SELECT snapshot_id, file_id, record_no, name, cells[place] AS value
    FROM named
    QUALIFY place = max(place) OVER (PARTITION BY file_id, record_no, name)
)
PIVOT (
    any_value(value) FOR name IN (
        'transaction_id', 'user_id', 'product_id', 'product_category', 'quantity', 'price_per_unit',
        'payment_method', 'transaction_date', 'shipping_country', 'is_returned', 'total_price'
    )
)
