-- Null, repeated and badly formatted keys of both targets.
WITH keys AS (
    SELECT 'address_dim' AS table_name, zipcode FROM address_dim
    UNION ALL
    SELECT 'code_rejects' AS table_name, zipcode FROM code_rejects
), counted AS (
    SELECT table_name, zipcode, CAST(count(*) AS BIGINT) AS n_rows FROM keys GROUP BY table_name, zipcode
)
SELECT table_name, zipcode, 'null_key' AS issue, n_rows FROM counted WHERE zipcode IS NULL
UNION ALL
SELECT table_name, zipcode, 'repeated_key', n_rows FROM counted WHERE zipcode IS NOT NULL AND n_rows > 1
UNION ALL
SELECT table_name, zipcode, 'bad_format', n_rows FROM counted
WHERE zipcode IS NOT NULL AND NOT regexp_full_match(zipcode, '[0-9]{8}')
