-- Pending codes of each active catalog source by the day one of its rows first gave them.
WITH active AS (
    SELECT source_rank, table_origin, code_column FROM source_catalog WHERE active
), raw AS (
    SELECT a.source_rank, a.table_origin, s.updated_at,
           CASE a.code_column
               WHEN 'postal_code' THEN s.postal_code
               WHEN 'delivery_code' THEN s.delivery_code
               WHEN 'postal_code_num' THEN CAST(s.postal_code_num AS VARCHAR)
           END AS raw_code
    FROM source_rows s JOIN active a ON s.table_origin = a.table_origin
), kept AS (
    SELECT source_rank, table_origin, updated_at, lpad(regexp_replace(raw_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode
    FROM raw
), seen AS (
    SELECT zipcode FROM address_dim WHERE zipcode IS NOT NULL
    UNION
    SELECT zipcode FROM code_rejects WHERE zipcode IS NOT NULL
), first AS (
    SELECT table_origin, source_rank, zipcode, min(updated_at) AS first_seen
    FROM kept k
    WHERE zipcode IS NOT NULL AND substr(zipcode, 1, 5) <> '00000'
      AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.zipcode = k.zipcode)
    GROUP BY table_origin, source_rank, zipcode
)
SELECT table_origin, CAST(first_seen AS DATE) AS first_day, CAST(count(*) AS BIGINT) AS codes
FROM first GROUP BY table_origin, first_day
