-- Every row of the dimension, with the geocoder's pair where it had none of these and a whole one exists now.
WITH best AS (
    SELECT geo_query, TRY_CAST(geo_lat AS DECIMAL(38, 9)) AS new_lat, TRY_CAST(geo_lon AS DECIMAL(38, 9)) AS new_lon
    FROM geo_results
    WHERE geo_query IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY geo_query
        ORDER BY (geo_lat IS NULL OR geo_lon IS NULL), (geo_failed = false) IS NOT TRUE,
                 geo_lat NULLS LAST, geo_lon NULLS LAST, fetched_at
    ) = 1
), looked AS (
    SELECT a.*, new_lat, new_lon, new_lat IS NOT NULL AND new_lon IS NOT NULL AS upgraded
    FROM address_dim a LEFT JOIN best b
      ON (NOT a.openstreetmap_flag OR a.latitude IS NULL OR a.longitude IS NULL)
     AND b.geo_query = a.zipcode || ' ' || coalesce(a.street, '') || ' ' || coalesce(a.city, '')
)
SELECT zipcode, street, street_range, district, city, state,
       CASE WHEN upgraded THEN new_lat ELSE latitude END AS latitude,
       CASE WHEN upgraded THEN new_lon ELSE longitude END AS longitude,
       openstreetmap_flag OR upgraded AS openstreetmap_flag,
       ingestion_date, ingestion_hour, upgraded
FROM looked
