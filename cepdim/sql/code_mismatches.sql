-- Directory hits whose returned code differs from the requested one.
WITH best AS (
    SELECT request_code, http_status, body FROM (
        SELECT *, row_number() OVER (
            PARTITION BY request_code
            ORDER BY (http_status = 200) IS NOT TRUE, body NULLS LAST, fetched_at, http_status NULLS LAST
        ) AS rn
        FROM lookup_responses WHERE request_code IS NOT NULL
    ) r WHERE rn = 1
), parsed AS (
    SELECT *, coalesce(json_valid(body), false)
              AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AS is_object
    FROM best
), hits AS (
    SELECT request_code, json_extract_string(body, '$.cep') AS returned_code
    FROM parsed
    WHERE http_status = 200 AND is_object
      AND (CASE WHEN is_object THEN json_extract_string(body, '$.cep') IS NOT NULL
                                    AND coalesce(json_type(body, '$.cidade'), 'NULL') <> 'NULL'
                                    AND coalesce(json_type(body, '$.estado'), 'NULL') <> 'NULL' END)
), mismatched AS (
    SELECT * FROM hits WHERE returned_code <> request_code
)
SELECT request_code, returned_code,
       returned_code IN (SELECT zipcode FROM address_dim WHERE zipcode IS NOT NULL) AS returned_known,
       CAST(count(*) OVER (PARTITION BY returned_code) AS BIGINT) AS requests_for_code
FROM mismatched
