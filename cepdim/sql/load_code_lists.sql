-- Every listed code resolved without exclusions; whether a row was appended for it.
WITH first_messages AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at, body NULLS LAST) AS rn
        FROM request_log
    ) m WHERE rn = 1
), lists AS (
    SELECT msg_id, received_at, body FROM first_messages
    WHERE content_type = 'application/json' AND json_valid(body)
      AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
      AND (CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                THEN json_type(body, '$.tabela_bq') IS NULL AND json_type(body, '$.ceps') = 'ARRAY' END)
), elements AS (
    SELECT msg_id, received_at,
           CASE WHEN json_type(body, '$.tabela_origem') = 'VARCHAR'
                THEN json_extract_string(body, '$.tabela_origem') END AS table_origin,
           json_extract_string(body, '$.ceps[' || pos || ']') AS raw_code
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.ceps') AS BIGINT))) AS pos FROM lists) p
), listed_codes AS (
    SELECT * FROM (
        SELECT msg_id, received_at, table_origin,
               lpad(regexp_replace(raw_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode
        FROM elements
    ) n
    WHERE zipcode IS NOT NULL AND substr(zipcode, 1, 5) <> '00000'
), active AS (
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
    SELECT zipcode AS request_code, arg_min_null(table_origin, (received_at, msg_id)) AS table_origin
    FROM listed_codes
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
),
resolved_rows AS (SELECT request_code, table_origin, status,
           CASE WHEN status = 'found' THEN cep END AS zipcode,
           CASE WHEN status = 'found' THEN nullif(logradouro, 'None') END AS street,
           CASE WHEN status = 'found' THEN nullif(complemento, 'None') END AS street_range,
           CASE WHEN status = 'found' THEN nullif(bairro, 'None') END AS district,
           CASE WHEN status = 'found' THEN nullif(city_name, 'None') END AS city,
           CASE WHEN status = 'found' THEN nullif(state_code, 'None') END AS state,
           CASE WHEN status <> 'found' THEN NULL
                WHEN matched THEN TRY_CAST(geo_lat AS DECIMAL(38, 9))
                WHEN regexp_full_match(lat_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(lat_text AS DECIMAL(38, 9)) END AS latitude,
           CASE WHEN status <> 'found' THEN NULL
                WHEN matched THEN TRY_CAST(geo_lon AS DECIMAL(38, 9))
                WHEN regexp_full_match(lon_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(lon_text AS DECIMAL(38, 9)) END AS longitude,
           CASE WHEN status = 'found' THEN matched END AS openstreetmap_flag,
           CASE WHEN status = 'found' THEN DATE '2027-01-01' END AS ingestion_date,
           CASE WHEN status = 'found' THEN '03:00:00.000000' END AS ingestion_hour
    FROM resolved
), winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY zipcode ORDER BY request_code <> zipcode, request_code) AS wn
        FROM resolved_rows WHERE status = 'found' AND zipcode IS NOT NULL
    ) w WHERE wn = 1
), inserted_addresses AS (
    SELECT * FROM winners w
    WHERE NOT EXISTS (SELECT 1 FROM address_dim a WHERE a.zipcode = w.zipcode)
), inserted_rejects AS (
    SELECT DISTINCT request_code AS zipcode, nullif(table_origin, 'None') AS table_origin
    FROM resolved_rows r
    WHERE status = 'not_found' AND request_code IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM code_rejects c WHERE c.zipcode = r.request_code)
)
SELECT r.request_code AS zipcode, r.table_origin, r.status,
       (r.status = 'found' AND EXISTS (SELECT 1 FROM inserted_addresses a WHERE a.request_code = r.request_code))
       OR (r.status = 'not_found' AND EXISTS (SELECT 1 FROM inserted_rejects j WHERE j.zipcode = r.request_code))
           AS inserted
FROM resolved_rows r
