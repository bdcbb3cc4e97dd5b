-- Address keys that differ from a rejected code in one digit, or by two neighbouring digits swapped.
WITH known AS (
    SELECT DISTINCT zipcode FROM address_dim WHERE regexp_full_match(zipcode, '[0-9]{8}')
), rejected AS (
    SELECT DISTINCT zipcode FROM (
        SELECT lpad(regexp_replace(zipcode, '[^0-9]', '', 'g'), 8, '0') AS zipcode FROM code_rejects
    ) n
    WHERE substr(zipcode, 1, 5) <> '00000' AND NOT EXISTS (SELECT 1 FROM address_dim a WHERE a.zipcode = n.zipcode)
), pairs AS (
    SELECT r.zipcode, k.zipcode AS suggested_code,
           list_filter(range(1, 9), lambda i: substr(r.zipcode, i, 1) <> substr(k.zipcode, i, 1)) AS places
    FROM rejected r, known k
    WHERE hamming(r.zipcode, k.zipcode) BETWEEN 1 AND 2
), fitting AS (
    SELECT zipcode, suggested_code, CASE WHEN len(places) = 1 THEN 'digit' ELSE 'swap' END AS difference
    FROM pairs
    WHERE len(places) = 1
       OR (places[2] = places[1] + 1
           AND substr(zipcode, places[1], 1) = substr(suggested_code, places[2], 1)
           AND substr(zipcode, places[2], 1) = substr(suggested_code, places[1], 1))
)
SELECT *, CAST(count(*) OVER (PARTITION BY zipcode) AS BIGINT) AS suggestions FROM fitting
