-- Codes held by both targets, with their row counts in each.
SELECT a.zipcode, a.address_rows, r.reject_rows
FROM (SELECT zipcode, CAST(count(*) AS BIGINT) AS address_rows FROM address_dim
      WHERE zipcode IS NOT NULL GROUP BY zipcode) a
JOIN (SELECT zipcode, CAST(count(*) AS BIGINT) AS reject_rows FROM code_rejects
      WHERE zipcode IS NOT NULL GROUP BY zipcode) r
  ON a.zipcode = r.zipcode
