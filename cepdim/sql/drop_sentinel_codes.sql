-- Raw source rows that are not null and not one of the sentinel texts (\N and 00000000).
SELECT row_id, postal_code AS raw_code FROM source_rows
WHERE postal_code IS NOT NULL AND postal_code NOT IN (chr(92) || 'N', '00000000')
