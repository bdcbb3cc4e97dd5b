-- Distinct kept codes of source_rows.postal_code with the number of rows giving each.
SELECT zipcode, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT lpad(regexp_replace(postal_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode FROM source_rows) n
WHERE zipcode IS NOT NULL AND substr(zipcode, 1, 5) <> '00000'
GROUP BY zipcode
