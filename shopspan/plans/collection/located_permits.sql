-- The ledger with WGS84 lon and lat and EPSG:5179 x and y, all null unless the point is placed.
WITH permit_points AS (
    SELECT * EXCLUDE (x, y), @number(x) AS east, @number(y) AS north,
           if(abs(north) < 1000, 4326, 2097) AS epsg
    FROM permits
), permit_degrees AS (SELECT * FROM @in_degrees(permit_points))
SELECT *, if(x IS NULL, NULL, wgs_lon) AS lon, if(x IS NULL, NULL, wgs_lat) AS lat
FROM @in_metres(permit_degrees)
