-- Every distinct request message classified as table_request, code_list, invalid or ignored.
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at, body NULLS LAST) AS rn
        FROM request_log
    ) m WHERE rn = 1
), typed AS (
    SELECT *, coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false) AS is_object
    FROM first
), fields AS (
    SELECT msg_id, content_type, is_object,
           CASE WHEN is_object THEN json_extract_string(body, '$.tabela_bq.campo_cep') END AS campo_cep,
           CASE WHEN is_object THEN json_extract_string(body, '$.tabela_bq.projeto') END AS projeto,
           CASE WHEN is_object THEN json_extract_string(body, '$.tabela_bq.dataset') END AS dataset,
           CASE WHEN is_object THEN json_extract_string(body, '$.tabela_bq.nome_tabela') END AS nome_tabela,
           CASE WHEN is_object THEN json_type(body, '$.ceps') END AS ceps_type,
           CASE WHEN is_object THEN json_type(body, '$.tabela_origem') END AS origin_type,
           CASE WHEN is_object THEN json_extract_string(body, '$.tabela_origem') END AS origin,
           CASE WHEN is_object AND json_type(body, '$.ceps') = 'ARRAY' THEN json_array_length(body, '$.ceps') END
               AS n_codes
    FROM typed
), routed AS (
    SELECT *,
           CASE WHEN content_type IS DISTINCT FROM 'application/json' THEN 'ignored'
                WHEN is_object AND campo_cep IS NOT NULL AND projeto IS NOT NULL AND dataset IS NOT NULL
                     AND nome_tabela IS NOT NULL THEN 'table_request'
                WHEN is_object AND ceps_type IS NOT NULL THEN 'code_list'
                ELSE 'invalid' END AS kind
    FROM fields
)
SELECT msg_id, kind,
       CASE WHEN kind = 'table_request' THEN projeto || '.' || dataset || '.' || nome_tabela
            WHEN kind = 'code_list' AND origin_type = 'VARCHAR' THEN origin END AS table_origin,
       CASE WHEN kind = 'table_request' THEN campo_cep END AS code_column,
       CAST(n_codes AS INTEGER) AS n_codes
FROM routed
