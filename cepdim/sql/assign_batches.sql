-- The pending set cut into batches of 100 per owner, numbered in code order.
WITH active AS (
    SELECT source_rank, table_origin, code_column FROM source_catalog WHERE active
), raw AS (
    SELECT a.source_rank, a.table_origin,
           CASE a.code_column
               WHEN 'postal_code' THEN s.postal_code
               WHEN 'delivery_code' THEN s.delivery_code
               WHEN 'postal_code_num' THEN CAST(s.postal_code_num AS VARCHAR)
           END AS raw_code
    FROM source_rows s JOIN active a ON s.table_origin = a.table_origin
), kept AS (
    SELECT source_rank, table_origin, lpad(regexp_replace(raw_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode
    FROM raw
), seen AS (
    SELECT zipcode FROM address_dim WHERE zipcode IS NOT NULL
    UNION
    SELECT zipcode FROM code_rejects WHERE zipcode IS NOT NULL
),
owners AS (
    SELECT zipcode,
           arg_min(table_origin, source_rank) AS table_origin,
           min(source_rank) AS source_rank,
           CAST(count(DISTINCT source_rank) AS BIGINT) AS n_sources
    FROM kept k
    WHERE zipcode IS NOT NULL AND substr(zipcode, 1, 5) <> '00000'
      AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.zipcode = k.zipcode)
    GROUP BY zipcode
)
SELECT zipcode, table_origin,
       CAST(floor((row_number() OVER (PARTITION BY table_origin ORDER BY zipcode) - 1) / 100) AS INTEGER) AS batch_id
FROM owners
