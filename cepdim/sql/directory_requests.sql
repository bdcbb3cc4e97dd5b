-- Pending codes whose directory answer is unusable, with the reason.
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
), pending AS (
    SELECT zipcode AS request_code, arg_min(table_origin, source_rank) AS table_origin
    FROM kept k
    WHERE zipcode IS NOT NULL AND substr(zipcode, 1, 5) <> '00000'
      AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.zipcode = k.zipcode)
    GROUP BY zipcode
), best AS (
    SELECT request_code, http_status, body FROM (
        SELECT *, row_number() OVER (
            PARTITION BY request_code
            ORDER BY (http_status = 200) IS NOT TRUE, body NULLS LAST, fetched_at, http_status NULLS LAST
        ) AS rn
        FROM lookup_responses WHERE request_code IS NOT NULL
    ) r WHERE rn = 1
), looked AS (
    SELECT p.request_code, p.table_origin, b.request_code IS NOT NULL AS has_response, b.http_status, b.body,
           coalesce(json_valid(b.body), false)
               AND (CASE WHEN json_valid(b.body) THEN json_type(b.body) END) = 'OBJECT' AS is_object
    FROM pending p LEFT JOIN best b ON p.request_code = b.request_code
), fields AS (
    SELECT *,
           CASE WHEN is_object THEN json_extract_string(body, '$.cep') END AS cep,
           CASE WHEN is_object THEN json_extract_string(body, '$.logradouro') END AS logradouro,
           CASE WHEN is_object THEN json_extract_string(body, '$.complemento') END AS complemento,
           CASE WHEN is_object THEN json_extract_string(body, '$.bairro') END AS bairro,
           CASE WHEN is_object THEN json_extract_string(body, '$.cidade.nome') END AS city_name,
           CASE WHEN is_object THEN json_extract_string(body, '$.estado.sigla') END AS state_code,
           CASE WHEN is_object THEN json_extract_string(body, '$.latitude') END AS lat_text,
           CASE WHEN is_object THEN json_extract_string(body, '$.longitude') END AS lon_text,
           CASE WHEN is_object THEN coalesce(json_type(body, '$.cidade'), 'NULL') <> 'NULL' ELSE false END AS has_cidade,
           CASE WHEN is_object THEN coalesce(json_type(body, '$.estado'), 'NULL') <> 'NULL' ELSE false END AS has_estado
    FROM looked
), classified AS (
    SELECT *,
           CASE WHEN NOT has_response THEN 'retry'
                WHEN http_status IS DISTINCT FROM 200 THEN 'retry'
                WHEN NOT is_object THEN 'retry'
                WHEN cep IS NULL THEN 'not_found'
                WHEN NOT (has_cidade AND has_estado) THEN 'malformed'
                ELSE 'found' END AS directory_status
    FROM fields
), queried AS (
    SELECT *, CASE WHEN directory_status = 'found'
                   THEN cep || ' ' || coalesce(logradouro, '') || ' ' || coalesce(city_name, '') END AS geo_query
    FROM classified
), geo AS (
    SELECT geo_query, geo_lat, geo_lon, geo_failed,
           geo_lat IS NOT NULL AND geo_lon IS NOT NULL AS matched
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY geo_query
            ORDER BY (geo_lat IS NULL OR geo_lon IS NULL), (geo_failed = false) IS NOT TRUE,
                     geo_lat NULLS LAST, geo_lon NULLS LAST, fetched_at
        ) AS rn
        FROM geo_results WHERE geo_query IS NOT NULL
    ) g WHERE rn = 1
), resolved AS (
    SELECT q.*, g.geo_lat, g.geo_lon, coalesce(g.matched, false) AS matched,
           CASE WHEN q.directory_status = 'found' AND coalesce(g.geo_failed, false) THEN 'retry'
                ELSE q.directory_status END AS status
    FROM queried q LEFT JOIN geo g ON q.geo_query = g.geo_query
)
SELECT request_code AS zipcode, table_origin,
       CASE WHEN NOT has_response THEN 'no_response'
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            ELSE 'bad_body' END AS reason
FROM looked
WHERE NOT has_response OR http_status IS DISTINCT FROM 200 OR NOT is_object
