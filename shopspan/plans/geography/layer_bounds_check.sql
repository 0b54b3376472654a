WITH bounds AS (
    SELECT min(x1) AS min_x, min(y1) AS min_y, max(x1) AS max_x, max(y1) AS max_y FROM @district_edges
)
SELECT origin, source_epsg, count(*) AS points,
       count(*) FILTER (x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y) AS inside_bounds,
       count(x) - inside_bounds AS outside_bounds, count(*) - count(x) AS unplaced,
       min_x, min_y, max_x, max_y
FROM @projected_stores, bounds GROUP BY origin, source_epsg, min_x, min_y, max_x, max_y
