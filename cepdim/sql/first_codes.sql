-- The 2,000 smallest pending codes, taken after the exclusions.
WITH normalised AS (
    SELECT lpad(regexp_replace(postal_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode FROM source_rows
), codes AS (
    SELECT DISTINCT zipcode FROM normalised
    WHERE zipcode IS NOT NULL AND substr(zipcode, 1, 5) <> '00000'
), seen AS (
    SELECT zipcode FROM address_dim WHERE zipcode IS NOT NULL
    UNION
    SELECT zipcode FROM code_rejects WHERE zipcode IS NOT NULL
)
SELECT zipcode FROM codes c WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.zipcode = c.zipcode)
ORDER BY zipcode LIMIT 2000
