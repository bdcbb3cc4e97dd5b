-- Geocoder coverage of the dimension per state (null state is its own group).
SELECT state,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE openstreetmap_flag) AS BIGINT) AS osm_rows,
       CAST(count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS BIGINT) AS null_coordinate_rows,
       count(*) FILTER (WHERE openstreetmap_flag) / count(*) AS osm_share
FROM address_dim
GROUP BY state
