-- Every edge, in EPSG:5179, of the districts that have a shape.
WITH ring_rows AS (
    SELECT bas_id, coalesce(epsg, 5179) AS epsg, generate_subscripts(rings, 1) AS ring_no,
           unnest(rings) AS ring
    FROM districts
), vertex_rows AS (
    SELECT bas_id, epsg, ring_no, len(ring) AS ring_size, generate_subscripts(ring, 1) AS vertex_no,
           unnest(ring).x AS east, unnest(ring).y AS north
    FROM ring_rows
), vertex_degrees AS (SELECT * FROM @in_degrees(vertex_rows)
), vertices AS MATERIALIZED (
    SELECT bas_id, ring_no, ring_size, vertex_no, x IS NOT NULL AS is_placed,
           if(epsg = 5179, east, x) AS vx, if(epsg = 5179, north, y) AS vy
    FROM @in_metres(vertex_degrees)
)
SELECT a.bas_id, a.ring_no, a.vx AS x1, a.vy AS y1, b.vx AS x2, b.vy AS y2
FROM vertices a JOIN vertices b
  ON a.bas_id = b.bas_id AND a.ring_no = b.ring_no AND b.vertex_no = a.vertex_no % a.ring_size + 1
WHERE a.bas_id NOT IN (SELECT bas_id FROM vertices WHERE NOT is_placed)
  AND a.bas_id NOT IN (SELECT bas_id FROM ring_rows WHERE coalesce(len(ring), 0) = 0)
