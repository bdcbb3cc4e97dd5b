-- Each pending code with the http_status, body and fetched_at of its best directory response.
WITH normalised AS (
    SELECT lpad(regexp_replace(postal_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode FROM source_rows
), codes AS (
    SELECT DISTINCT zipcode FROM normalised WHERE zipcode IS NOT NULL AND substr(zipcode, 1, 5) <> '00000'
), seen AS (
    SELECT zipcode FROM address_dim WHERE zipcode IS NOT NULL
    UNION
    SELECT zipcode FROM code_rejects WHERE zipcode IS NOT NULL
), pending AS (
    SELECT zipcode FROM codes c WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.zipcode = c.zipcode)
), best AS (
    SELECT request_code, http_status, body, fetched_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY request_code
            ORDER BY (http_status = 200) IS NOT TRUE, body NULLS LAST, fetched_at, http_status NULLS LAST
        ) AS rn
        FROM lookup_responses WHERE request_code IS NOT NULL
    ) r WHERE rn = 1
)
SELECT p.zipcode, b.http_status, b.body, b.fetched_at
FROM pending p LEFT JOIN best b ON p.zipcode = b.request_code
