WITH answers AS (
    SELECT nullif(regexp_replace(trim(address, ' '), ' +', ' ', 'g'), '') AS asked,
           @number(geo_point.y) AS lat, @number(geo_point.x) AS lng
    FROM geocodes WHERE status = 'OK' AND lat IS NOT NULL AND lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asked ORDER BY fetched_at DESC, lng, lat) = 1
)
SELECT ledger_no, lat, lng
FROM permits LEFT JOIN answers ON asked = regexp_replace(trim(rdnwhladdr, ' '), ' +', ' ', 'g')
