-- Distinct messages the loader cannot use, with the reason.
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at, body NULLS LAST) AS rn
        FROM request_log
    ) m WHERE rn = 1
), typed AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS json_kind FROM first
), fields AS (
    SELECT msg_id, content_type, body, json_kind, coalesce(json_kind = 'OBJECT', false) AS is_object,
           CASE WHEN json_kind = 'OBJECT' THEN
               json_extract_string(body, '$.tabela_bq.campo_cep') IS NOT NULL
               AND json_extract_string(body, '$.tabela_bq.projeto') IS NOT NULL
               AND json_extract_string(body, '$.tabela_bq.dataset') IS NOT NULL
               AND json_extract_string(body, '$.tabela_bq.nome_tabela') IS NOT NULL
           ELSE false END AS table_request,
           CASE WHEN json_kind = 'OBJECT' THEN json_type(body, '$.ceps') END AS ceps_type
    FROM typed
)
SELECT msg_id,
       CASE WHEN content_type IS DISTINCT FROM 'application/json' THEN 'content_type'
            WHEN json_kind IS NULL THEN 'not_json'
            WHEN json_kind <> 'OBJECT' THEN 'not_object'
            WHEN NOT table_request AND ceps_type IS NULL THEN 'bad_request'
            ELSE 'ceps_not_list' END AS reason,
       body
FROM fields
WHERE content_type IS DISTINCT FROM 'application/json'
   OR json_kind IS NULL
   OR json_kind <> 'OBJECT'
   OR (NOT table_request AND (ceps_type IS NULL OR ceps_type <> 'ARRAY'))
