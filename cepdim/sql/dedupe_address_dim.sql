-- The dimension reduced to its earliest written row per non-null key.
SELECT zipcode, street, street_range, district, city, state, latitude, longitude, openstreetmap_flag,
       ingestion_date, ingestion_hour
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY zipcode
        ORDER BY ingestion_date NULLS LAST,
                 CASE WHEN regexp_full_match(ingestion_hour, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                      THEN ((CAST(split_part(ingestion_hour, ':', 1) AS BIGINT) * 60
                             + CAST(split_part(ingestion_hour, ':', 2) AS BIGINT)) * 60
                             + CAST(split_part(split_part(ingestion_hour, ':', 3), '.', 1) AS BIGINT)) * 1000000
                           + CAST(rpad(coalesce(nullif(split_part(split_part(ingestion_hour, ':', 3), '.', 2), ''), '0'),
                                       6, '0') AS BIGINT)
                 END NULLS LAST,
                 street NULLS LAST, district NULLS LAST, city NULLS LAST, state NULLS LAST,
                 street_range NULLS LAST, latitude NULLS LAST, longitude NULLS LAST, openstreetmap_flag NULLS LAST
    ) AS rn
    FROM address_dim WHERE zipcode IS NOT NULL
) d
WHERE rn = 1
