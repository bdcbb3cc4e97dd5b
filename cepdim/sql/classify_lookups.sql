-- One status per requested code, classified by its best response and the best geocode of its search text.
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
), fields AS (
    SELECT *,
           CASE WHEN is_object THEN json_extract_string(body, '$.cep') END AS cep,
           CASE WHEN is_object THEN json_extract_string(body, '$.logradouro') END AS logradouro,
           CASE WHEN is_object THEN json_extract_string(body, '$.cidade.nome') END AS city_name,
           CASE WHEN is_object THEN coalesce(json_type(body, '$.cidade'), 'NULL') <> 'NULL' ELSE false END AS has_cidade,
           CASE WHEN is_object THEN coalesce(json_type(body, '$.estado'), 'NULL') <> 'NULL' ELSE false END AS has_estado
    FROM parsed
), classified AS (
    SELECT *,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'retry'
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
    SELECT geo_query, geo_failed FROM (
        SELECT *, row_number() OVER (
            PARTITION BY geo_query
            ORDER BY (geo_lat IS NULL OR geo_lon IS NULL), (geo_failed = false) IS NOT TRUE,
                     geo_lat NULLS LAST, geo_lon NULLS LAST, fetched_at
        ) AS rn
        FROM geo_results WHERE geo_query IS NOT NULL
    ) g WHERE rn = 1
)
SELECT q.request_code,
       CASE WHEN q.directory_status = 'found' AND coalesce(g.geo_failed, false) THEN 'retry'
            ELSE q.directory_status END AS status
FROM queried q LEFT JOIN geo g ON q.geo_query = g.geo_query
