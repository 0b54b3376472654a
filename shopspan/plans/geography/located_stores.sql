-- The unified stores that have coordinates, with their system and their point in EPSG:5179.
WITH store_points AS (
    SELECT *, lon AS east, lat AS north, if(abs(lat) < 1000, 4326, 2097) AS epsg
    FROM @unified_stores WHERE lon IS NOT NULL AND lat IS NOT NULL
), store_degrees AS (SELECT * FROM @in_degrees(store_points))
SELECT * FROM @in_metres(store_degrees)
