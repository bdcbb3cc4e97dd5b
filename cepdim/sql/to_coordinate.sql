-- Coordinate text of every object response and its decimal(38,9) value; text that is not a number gives null.
WITH r AS (
    SELECT request_code, fetched_at, body,
           coalesce(json_valid(body), false) AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
               AS is_object
    FROM lookup_responses
), t AS (
    SELECT request_code, fetched_at,
           json_extract_string(body, '$.latitude') AS latitude_text,
           json_extract_string(body, '$.longitude') AS longitude_text
    FROM r WHERE is_object
)
SELECT request_code, fetched_at, latitude_text, longitude_text,
       CASE WHEN regexp_full_match(latitude_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(latitude_text AS DECIMAL(38, 9)) END AS latitude,
       CASE WHEN regexp_full_match(longitude_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(longitude_text AS DECIMAL(38, 9)) END AS longitude
FROM t
