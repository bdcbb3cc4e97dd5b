-- Each pending directory hit with its search text and the best geocoder result for that exact text.
WITH normalised AS (
    SELECT lpad(regexp_replace(postal_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode FROM source_rows
), codes AS (
    SELECT DISTINCT zipcode FROM normalised WHERE zipcode IS NOT NULL AND substr(zipcode, 1, 5) <> '00000'
), seen AS (
    SELECT zipcode FROM address_dim WHERE zipcode IS NOT NULL
    UNION
    SELECT zipcode FROM code_rejects WHERE zipcode IS NOT NULL
), pending AS (
    SELECT zipcode FROM codes c WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.zipcode = c.zipcode)
), best AS (
    SELECT request_code, http_status, body FROM (
        SELECT *, row_number() OVER (
            PARTITION BY request_code
            ORDER BY (http_status = 200) IS NOT TRUE, body NULLS LAST, fetched_at, http_status NULLS LAST
        ) AS rn
        FROM lookup_responses WHERE request_code IS NOT NULL
    ) r WHERE rn = 1
), parsed AS (
    SELECT p.zipcode, b.http_status, b.body,
           coalesce(json_valid(b.body), false)
               AND (CASE WHEN json_valid(b.body) THEN json_type(b.body) END) = 'OBJECT' AS is_object
    FROM pending p JOIN best b ON p.zipcode = b.request_code
), hits AS (
    SELECT zipcode,
           json_extract_string(body, '$.cep') || ' ' || coalesce(json_extract_string(body, '$.logradouro'), '')
               || ' ' || coalesce(json_extract_string(body, '$.cidade.nome'), '') AS geo_query
    FROM parsed
    WHERE http_status = 200 AND is_object
      AND (CASE WHEN is_object THEN json_extract_string(body, '$.cep') IS NOT NULL
                                    AND coalesce(json_type(body, '$.cidade'), 'NULL') <> 'NULL'
                                    AND coalesce(json_type(body, '$.estado'), 'NULL') <> 'NULL' END)
), geo AS (
    SELECT geo_query, geo_lat, geo_lon, geo_failed FROM (
        SELECT *, row_number() OVER (
            PARTITION BY geo_query
            ORDER BY (geo_lat IS NULL OR geo_lon IS NULL), (geo_failed = false) IS NOT TRUE,
                     geo_lat NULLS LAST, geo_lon NULLS LAST, fetched_at
        ) AS rn
        FROM geo_results WHERE geo_query IS NOT NULL
    ) g WHERE rn = 1
)
SELECT h.zipcode, h.geo_query, g.geo_lat, g.geo_lon, g.geo_failed
FROM hits h LEFT JOIN geo g ON h.geo_query = g.geo_query
