-- The eight address fields of every recorded directory response.
WITH r AS (
    SELECT request_code, fetched_at, body,
           coalesce(json_valid(body), false) AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
               AS is_object
    FROM lookup_responses
)
SELECT request_code, fetched_at, is_object,
       CASE WHEN is_object THEN json_extract_string(body, '$.cep') END AS cep,
       CASE WHEN is_object THEN json_extract_string(body, '$.logradouro') END AS logradouro,
       CASE WHEN is_object THEN json_extract_string(body, '$.complemento') END AS complemento,
       CASE WHEN is_object THEN json_extract_string(body, '$.bairro') END AS bairro,
       CASE WHEN is_object THEN json_extract_string(body, '$.cidade.nome') END AS city_name,
       CASE WHEN is_object THEN json_extract_string(body, '$.estado.sigla') END AS state_code,
       CASE WHEN is_object THEN json_extract_string(body, '$.latitude') END AS latitude,
       CASE WHEN is_object THEN json_extract_string(body, '$.longitude') END AS longitude
FROM r
