-- Every stored non-null key of the two targets, flagged by the table(s) holding it.
SELECT zipcode, bool_or(a) AS in_addresses, bool_or(r) AS in_rejects FROM (
    SELECT zipcode, true AS a, false AS r FROM address_dim
    UNION ALL
    SELECT zipcode, false AS a, true AS r FROM code_rejects
) k
WHERE zipcode IS NOT NULL
GROUP BY zipcode
