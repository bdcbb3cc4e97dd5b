-- One geocoder result per exact search text: both coordinates first, then not failed, then smallest values.
SELECT geo_query, geo_lat, geo_lon, geo_failed,
       geo_lat IS NOT NULL AND geo_lon IS NOT NULL AS matched
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY geo_query
        ORDER BY (geo_lat IS NULL OR geo_lon IS NULL), (geo_failed = false) IS NOT TRUE,
                 geo_lat NULLS LAST, geo_lon NULLS LAST, fetched_at
    ) AS rn
    FROM geo_results WHERE geo_query IS NOT NULL
) g
WHERE rn = 1
