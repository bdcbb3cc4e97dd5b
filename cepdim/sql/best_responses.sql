-- One directory response per requested code: 200 first, then smallest body, earliest call, smallest status.
SELECT request_code, http_status, body, fetched_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY request_code
        ORDER BY (http_status = 200) IS NOT TRUE, body NULLS LAST, fetched_at, http_status NULLS LAST
    ) AS rn
    FROM lookup_responses WHERE request_code IS NOT NULL
) r
WHERE rn = 1
