SELECT bas_id, coalesce(epsg, 5179) AS source_epsg, count(DISTINCT ring_no)::INT AS ring_count,
       count(x1)::INT AS vertex_count, min(x1) AS min_x, min(y1) AS min_y, max(x1) AS max_x,
       max(y1) AS max_y, sum(sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)) AS perimeter_m
FROM districts LEFT JOIN @district_edges e USING (bas_id) GROUP BY ALL
