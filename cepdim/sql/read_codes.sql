-- The integer code column postal_code_num as decimal text, with row id and origin.
SELECT row_id, table_origin, CAST(postal_code_num AS VARCHAR) AS raw_code FROM source_rows
