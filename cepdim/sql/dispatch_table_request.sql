-- The table request (postal_code, varejo-prd, cadastro, clientes) as code-list messages of 100 codes.
WITH normalised AS (
    SELECT lpad(regexp_replace(postal_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode
    FROM source_rows WHERE table_origin = 'varejo-prd.cadastro.clientes'
), codes AS (
    SELECT DISTINCT zipcode FROM normalised WHERE zipcode IS NOT NULL AND substr(zipcode, 1, 5) <> '00000'
), seen AS (
    SELECT zipcode FROM address_dim WHERE zipcode IS NOT NULL
    UNION
    SELECT zipcode FROM code_rejects WHERE zipcode IS NOT NULL
), batches AS (
    SELECT zipcode, CAST(floor((row_number() OVER (ORDER BY zipcode) - 1) / 100) AS INTEGER) AS batch_id
    FROM codes c WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.zipcode = c.zipcode)
), packed AS (
    SELECT batch_id, list(zipcode ORDER BY zipcode) AS codes FROM batches GROUP BY batch_id
)
SELECT 'varejo-prd.cadastro.clientes' AS table_origin, batch_id, CAST(len(codes) AS INTEGER) AS n_codes, codes,
       CAST(json_object('tabela_origem', 'varejo-prd.cadastro.clientes', 'ceps', codes) AS VARCHAR) AS message
FROM packed
