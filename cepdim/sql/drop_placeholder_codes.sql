-- Normalised source rows whose code is not null and does not start with five zeros.
SELECT row_id, raw_code, zipcode FROM (
    SELECT row_id, postal_code AS raw_code,
           lpad(regexp_replace(postal_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode
    FROM source_rows
) n
WHERE zipcode IS NOT NULL AND substr(zipcode, 1, 5) <> '00000'
