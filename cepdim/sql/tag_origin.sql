-- Distinct kept codes of one source table, tagged with its qualified name.
SELECT DISTINCT zipcode, 'varejo-prd.crm.leads' AS table_origin
FROM (
    SELECT lpad(regexp_replace(postal_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode
    FROM source_rows WHERE table_origin = 'varejo-prd.crm.leads'
) n
WHERE zipcode IS NOT NULL AND substr(zipcode, 1, 5) <> '00000'
