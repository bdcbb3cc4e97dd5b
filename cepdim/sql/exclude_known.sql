-- Distinct kept codes that are not a stored key of the address dimension.
WITH codes AS (
    SELECT DISTINCT zipcode
    FROM (SELECT lpad(regexp_replace(postal_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode FROM source_rows) n
    WHERE zipcode IS NOT NULL AND substr(zipcode, 1, 5) <> '00000'
)
SELECT zipcode FROM codes c
WHERE NOT EXISTS (SELECT 1 FROM address_dim a WHERE a.zipcode = c.zipcode)
