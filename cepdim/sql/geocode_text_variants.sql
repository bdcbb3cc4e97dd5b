-- Directory hits whose search text has no geocoder row but matches one after case folding and
-- collapsing runs of spaces, tabs and line breaks into one space (then trimming).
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
           json_extract_string(body, '$.cep') AS cep,
           json_extract_string(body, '$.logradouro') AS logradouro,
           json_extract_string(body, '$.cidade.nome') AS city_name
    FROM parsed
    WHERE http_status = 200 AND is_object
      AND (CASE WHEN is_object THEN json_extract_string(body, '$.cep') IS NOT NULL
                                    AND coalesce(json_type(body, '$.cidade'), 'NULL') <> 'NULL'
                                    AND coalesce(json_type(body, '$.estado'), 'NULL') <> 'NULL' END)
), queries AS (
    SELECT request_code, cep || ' ' || coalesce(logradouro, '') || ' ' || coalesce(city_name, '') AS geo_query
    FROM hits
), texts AS (
    SELECT geo_query, bool_or(geo_lat IS NOT NULL AND geo_lon IS NOT NULL) AS has_pair,
           trim(regexp_replace(lower(geo_query), '[ \t\r\n]+', ' ', 'g')) AS folded
    FROM geo_results WHERE geo_query IS NOT NULL
    GROUP BY geo_query
), variants AS (
    SELECT folded, min(geo_query) AS variant_query, CAST(count(*) AS BIGINT) AS n_variants,
           bool_or(has_pair) AS variant_matched
    FROM texts GROUP BY folded
)
SELECT q.request_code, q.geo_query, v.variant_query, v.n_variants, v.variant_matched
FROM queries q
JOIN variants v ON trim(regexp_replace(lower(q.geo_query), '[ \t\r\n]+', ' ', 'g')) = v.folded
WHERE q.geo_query NOT IN (SELECT geo_query FROM texts)
