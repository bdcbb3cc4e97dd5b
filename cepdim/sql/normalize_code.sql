-- Every source row with its raw postal code and the normalised 8-digit code.
SELECT row_id, postal_code AS raw_code, lpad(regexp_replace(postal_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode
FROM source_rows
