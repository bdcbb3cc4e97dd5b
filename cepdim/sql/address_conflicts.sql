-- Keys held by more than one dimension row, with the fields whose values differ (null counts as a value).
WITH per_key AS (
    SELECT zipcode, CAST(count(*) AS BIGINT) AS n_rows,
           count(DISTINCT street) + max(CAST(street IS NULL AS INTEGER)) AS street,
           count(DISTINCT street_range) + max(CAST(street_range IS NULL AS INTEGER)) AS street_range,
           count(DISTINCT district) + max(CAST(district IS NULL AS INTEGER)) AS district,
           count(DISTINCT city) + max(CAST(city IS NULL AS INTEGER)) AS city,
           count(DISTINCT state) + max(CAST(state IS NULL AS INTEGER)) AS state,
           count(DISTINCT latitude) + max(CAST(latitude IS NULL AS INTEGER)) AS latitude,
           count(DISTINCT longitude) + max(CAST(longitude IS NULL AS INTEGER)) AS longitude,
           count(DISTINCT openstreetmap_flag) + max(CAST(openstreetmap_flag IS NULL AS INTEGER)) AS openstreetmap_flag,
           count(DISTINCT ingestion_date) + max(CAST(ingestion_date IS NULL AS INTEGER)) AS ingestion_date,
           count(DISTINCT ingestion_hour) + max(CAST(ingestion_hour IS NULL AS INTEGER)) AS ingestion_hour
    FROM address_dim WHERE zipcode IS NOT NULL
    GROUP BY zipcode
    HAVING count(*) > 1
)
SELECT zipcode, n_rows,
       list_filter([
           CASE WHEN street > 1 THEN 'street' END,
           CASE WHEN street_range > 1 THEN 'street_range' END,
           CASE WHEN district > 1 THEN 'district' END,
           CASE WHEN city > 1 THEN 'city' END,
           CASE WHEN state > 1 THEN 'state' END,
           CASE WHEN latitude > 1 THEN 'latitude' END,
           CASE WHEN longitude > 1 THEN 'longitude' END,
           CASE WHEN openstreetmap_flag > 1 THEN 'openstreetmap_flag' END,
           CASE WHEN ingestion_date > 1 THEN 'ingestion_date' END,
           CASE WHEN ingestion_hour > 1 THEN 'ingestion_hour' END
       ], lambda x: x IS NOT NULL) AS differing_fields
FROM per_key
