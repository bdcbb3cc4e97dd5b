-- Coordinates of every code with status found: the geocoder's pair when matched, else the directory's.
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
    SELECT request_code,
           json_extract_string(body, '$.latitude') AS lat_text,
           json_extract_string(body, '$.longitude') AS lon_text,
           json_extract_string(body, '$.cep') || ' ' || coalesce(json_extract_string(body, '$.logradouro'), '')
               || ' ' || coalesce(json_extract_string(body, '$.cidade.nome'), '') AS geo_query
    FROM parsed
    WHERE http_status = 200 AND is_object
      AND (CASE WHEN is_object THEN json_extract_string(body, '$.cep') IS NOT NULL
                                    AND coalesce(json_type(body, '$.cidade'), 'NULL') <> 'NULL'
                                    AND coalesce(json_type(body, '$.estado'), 'NULL') <> 'NULL' END)
), geo AS (
    SELECT geo_query, geo_lat, geo_lon, geo_failed, geo_lat IS NOT NULL AND geo_lon IS NOT NULL AS matched FROM (
        SELECT *, row_number() OVER (
            PARTITION BY geo_query
            ORDER BY (geo_lat IS NULL OR geo_lon IS NULL), (geo_failed = false) IS NOT TRUE,
                     geo_lat NULLS LAST, geo_lon NULLS LAST, fetched_at
        ) AS rn
        FROM geo_results WHERE geo_query IS NOT NULL
    ) g WHERE rn = 1
)
SELECT h.request_code,
       CASE WHEN coalesce(g.matched, false) THEN TRY_CAST(g.geo_lat AS DECIMAL(38, 9))
            WHEN regexp_full_match(h.lat_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(h.lat_text AS DECIMAL(38, 9)) END AS latitude,
       CASE WHEN coalesce(g.matched, false) THEN TRY_CAST(g.geo_lon AS DECIMAL(38, 9))
            WHEN regexp_full_match(h.lon_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(h.lon_text AS DECIMAL(38, 9)) END AS longitude,
       coalesce(g.matched, false) AS openstreetmap_flag
FROM hits h LEFT JOIN geo g ON h.geo_query = g.geo_query
WHERE NOT coalesce(g.geo_failed, false)
