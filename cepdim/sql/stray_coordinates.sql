-- The distance of each address from the median place of the codes that share its first five digits.
WITH kept AS (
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
), places AS (
    SELECT zipcode, substr(zipcode, 1, 5) AS area, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon,
           latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS valid
    FROM kept
    WHERE regexp_full_match(zipcode, '[0-9]{8}') AND latitude IS NOT NULL AND longitude IS NOT NULL
), middles AS (
    SELECT area, count(*) AS area_codes, median(lat) AS mid_lat, median(lon) AS mid_lon
    FROM places WHERE valid GROUP BY area
)
SELECT zipcode, area, coalesce(area_codes, 0) AS area_codes,
       CASE WHEN valid THEN 2 * 6371.0 * asin(sqrt(least(1.0,
           sin(radians(lat - mid_lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(mid_lat)) * sin(radians(lon - mid_lon) / 2) ** 2))) END AS distance_km
FROM places LEFT JOIN middles USING (area)
