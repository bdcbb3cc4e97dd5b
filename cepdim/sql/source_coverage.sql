-- Per source table: kept rows split into known, rejected and pending rows.
WITH n AS (
    SELECT table_origin, lpad(regexp_replace(postal_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode
    FROM source_rows
), kept AS (
    SELECT * FROM n WHERE zipcode IS NOT NULL AND substr(zipcode, 1, 5) <> '00000'
), marked AS (
    SELECT table_origin,
           zipcode IN (SELECT zipcode FROM address_dim WHERE zipcode IS NOT NULL) AS known,
           zipcode IN (SELECT zipcode FROM code_rejects WHERE zipcode IS NOT NULL) AS rejected
    FROM kept
)
SELECT table_origin,
       CAST(count(*) AS BIGINT) AS kept_rows,
       CAST(count(*) FILTER (WHERE known) AS BIGINT) AS known_rows,
       CAST(count(*) FILTER (WHERE NOT known AND rejected) AS BIGINT) AS rejected_rows,
       CAST(count(*) FILTER (WHERE NOT known AND NOT rejected) AS BIGINT) AS pending_rows,
       count(*) FILTER (WHERE known) / count(*) AS known_share
FROM marked
GROUP BY table_origin
