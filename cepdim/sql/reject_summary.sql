-- The reject table per source table (null origin is its own group).
SELECT table_origin,
       CAST(count(*) AS BIGINT) AS reject_rows,
       CAST(count(DISTINCT zipcode) AS BIGINT) AS distinct_codes,
       CAST(count(*) FILTER (WHERE zipcode IS NULL) AS BIGINT) AS null_keys,
       min(ingestion_date) AS first_date,
       max(ingestion_date) AS last_date
FROM code_rejects
GROUP BY table_origin
