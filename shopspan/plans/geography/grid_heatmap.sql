WITH cells AS (
    SELECT cell_x, cell_y, count(*) AS store_count, count(*) FILTER (is_closed) AS closed_count,
           5179 AS epsg, 250e0 * cell_x + 125 AS east, 250e0 * cell_y + 125 AS north
    FROM @placed(stores) GROUP BY cell_x, cell_y
)
SELECT cell_x, cell_y, store_count, closed_count, closed_count / store_count AS closure_rate,
       wgs_lon AS center_lon, wgs_lat AS center_lat
FROM @in_degrees(cells)
