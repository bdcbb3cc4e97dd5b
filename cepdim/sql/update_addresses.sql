-- The dimension with the texts of the latest hit that the directory returned after a row was loaded.
WITH kept AS (
    SELECT zipcode, street, street_range, district, city, state, latitude, longitude, openstreetmap_flag,
           ingestion_date, ingestion_hour
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY zipcode
            ORDER BY ingestion_date NULLS LAST,
                     CASE WHEN regexp_full_match(ingestion_hour, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                          THEN ((CAST(split_part(ingestion_hour, ':', 1) AS BIGINT) * 60
                                 + CAST(split_part(ingestion_hour, ':', 2) AS BIGINT)) * 60
                                 + CAST(split_part(split_part(ingestion_hour, ':', 3), '.', 1) AS BIGINT)) * 1000000
                               + CAST(rpad(coalesce(nullif(split_part(split_part(ingestion_hour, ':', 3), '.', 2), ''), '0'),
                                           6, '0') AS BIGINT)
                     END NULLS LAST,
                     street NULLS LAST, district NULLS LAST, city NULLS LAST, state NULLS LAST,
                     street_range NULLS LAST, latitude NULLS LAST, longitude NULLS LAST, openstreetmap_flag NULLS LAST
        ) AS rn
        FROM address_dim WHERE zipcode IS NOT NULL
    ) d
    WHERE rn = 1
), objects AS (
    SELECT request_code, body, fetched_at FROM lookup_responses
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), answers AS (
    SELECT request_code, body, fetched_at,
           nullif(json_extract_string(body, '$.logradouro'), 'None') AS street,
           nullif(json_extract_string(body, '$.complemento'), 'None') AS street_range,
           nullif(json_extract_string(body, '$.bairro'), 'None') AS district,
           nullif(json_extract_string(body, '$.cidade.nome'), 'None') AS city,
           nullif(json_extract_string(body, '$.estado.sigla'), 'None') AS state
    FROM objects
    WHERE json_extract_string(body, '$.cep') = request_code
      AND coalesce(json_type(body, '$.cidade'), 'NULL') <> 'NULL'
      AND coalesce(json_type(body, '$.estado'), 'NULL') <> 'NULL'
), newest AS (
    SELECT a.* FROM answers a JOIN kept k ON a.request_code = k.zipcode
    WHERE a.fetched_at > CAST(CAST(k.ingestion_date AS VARCHAR) || ' ' || k.ingestion_hour || '+00' AS TIMESTAMPTZ)
    QUALIFY row_number() OVER (PARTITION BY a.request_code ORDER BY a.fetched_at DESC, a.body) = 1
), compared AS (
    SELECT k.*, n AS new, n.request_code IS NOT NULL
           AND (k.street, k.street_range, k.district, k.city, k.state)
               IS DISTINCT FROM (n.street, n.street_range, n.district, n.city, n.state) AS updated
    FROM kept k LEFT JOIN newest n ON n.request_code = k.zipcode
)
SELECT zipcode,
       CASE WHEN updated THEN new.street ELSE street END AS street,
       CASE WHEN updated THEN new.street_range ELSE street_range END AS street_range,
       CASE WHEN updated THEN new.district ELSE district END AS district,
       CASE WHEN updated THEN new.city ELSE city END AS city,
       CASE WHEN updated THEN new.state ELSE state END AS state,
       latitude, longitude, openstreetmap_flag,
       CASE WHEN updated THEN DATE '2027-01-01' ELSE ingestion_date END AS ingestion_date,
       CASE WHEN updated THEN '03:00:00.000000' ELSE ingestion_hour END AS ingestion_hour,
       updated
FROM compared
