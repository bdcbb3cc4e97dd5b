-- Address text fields of every object response, with the exact text None turned into null.
WITH r AS (
    SELECT request_code, fetched_at, body,
           coalesce(json_valid(body), false) AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
               AS is_object
    FROM lookup_responses
)
SELECT request_code, fetched_at,
       nullif(json_extract_string(body, '$.logradouro'), 'None') AS street,
       nullif(json_extract_string(body, '$.complemento'), 'None') AS street_range,
       nullif(json_extract_string(body, '$.bairro'), 'None') AS district,
       nullif(json_extract_string(body, '$.cidade.nome'), 'None') AS city,
       nullif(json_extract_string(body, '$.estado.sigla'), 'None') AS state
FROM r WHERE is_object
