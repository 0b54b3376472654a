WITH metres AS MATERIALIZED (
    SELECT @number(x) AS given_x, @number(y) AS given_y, unnest(['xy', 'yx']) AS axis_order FROM permits
), readings AS MATERIALIZED (
    SELECT unnest([2097, 5174, 5179, 5181]) AS epsg, axis_order,
           if(axis_order = 'xy', given_x, given_y) AS east, if(axis_order = 'xy', given_y, given_x) AS north
    FROM metres WHERE given_x IS NOT NULL AND abs(given_y) >= 1000
), located AS MATERIALIZED (FROM @in_degrees(readings)
), candidates AS (
    SELECT epsg, unnest(['xy', 'yx']) AS axis_order FROM (SELECT unnest([2097, 5174, 5179, 5181]) AS epsg)
)
SELECT epsg, axis_order, count(east) AS points,
       count(*) FILTER (wgs_lon > 126 AND wgs_lon < 128 AND wgs_lat > 36 AND wgs_lat < 38) AS hits,
       hits / nullif(points, 0) AS hit_share
FROM candidates LEFT JOIN located USING (epsg, axis_order) GROUP BY epsg, axis_order
