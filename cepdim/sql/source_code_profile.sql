-- Per source table: rows, null rows, dropped rows, truncated rows, distinct and pending codes.
WITH n AS (
    SELECT table_origin, postal_code AS raw,
           lpad(regexp_replace(postal_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode
    FROM source_rows
), f AS (
    SELECT *, coalesce(zipcode IS NOT NULL AND substr(zipcode, 1, 5) <> '00000', false) AS kept FROM n
), seen AS (
    SELECT zipcode FROM address_dim WHERE zipcode IS NOT NULL
    UNION
    SELECT zipcode FROM code_rejects WHERE zipcode IS NOT NULL
)
SELECT table_origin,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE raw IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE NOT kept) AS BIGINT) AS dropped_rows,
       CAST(count(*) FILTER (WHERE kept AND length(regexp_replace(raw, '[^0-9]', '', 'g')) > 8) AS BIGINT)
           AS truncated_rows,
       CAST(count(DISTINCT zipcode) FILTER (WHERE kept) AS BIGINT) AS distinct_codes,
       CAST(count(DISTINCT zipcode) FILTER (WHERE kept AND zipcode NOT IN (SELECT zipcode FROM seen)) AS BIGINT)
           AS pending_codes
FROM f
GROUP BY table_origin
