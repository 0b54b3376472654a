-- The placed rows of the relation $1, which has lon and lat, with x, y and their 250 m cell.
WITH with_degrees AS (SELECT *, lon AS wgs_lon, lat AS wgs_lat FROM $1)
SELECT *, floor(x / 250)::INT AS cell_x, floor(y / 250)::INT AS cell_y
FROM @in_metres(with_degrees) WHERE x IS NOT NULL
