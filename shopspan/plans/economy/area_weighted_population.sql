-- By Green's theorem, each edge adds or takes the part of a cell below it. Rings must not cross.
WITH edges AS MATERIALIZED (FROM @district_edges
), rings AS (
    SELECT bas_id, ring_no, sign(sum((x2 - x1) * (y1 + y2))) AS turn,
           max(x1) AS x, arg_max(y1, x1) AS y
    FROM edges GROUP BY ALL
), signs AS (
    SELECT r.bas_id, r.ring_no, turn * (1 - 2 * (count(e.x1) % 2)) AS sign
    FROM rings r LEFT JOIN edges e
      ON e.bas_id = r.bas_id AND e.ring_no <> r.ring_no AND (y1 > y) <> (y2 > y)
     AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    GROUP BY r.bas_id, r.ring_no, turn
), cell_columns AS (
    SELECT bas_id, min(y1) AS south, max(y1) AS north,
           unnest(generate_series(floor(min(x1) / 250)::INT, floor(max(x1) / 250)::INT)) AS cell_x
    FROM edges GROUP BY bas_id
), cells AS (
    SELECT bas_id, cell_x,
           unnest(generate_series(floor(south / 250)::INT, floor(north / 250)::INT)) AS cell_y
    FROM cell_columns
), stretches AS (
    SELECT bas_id, cell_x, cell_y, sign,
           least(greatest(x1, cell_x * 250), cell_x * 250 + 250) AS xa,
           least(greatest(x2, cell_x * 250), cell_x * 250 + 250) AS xb,
           if(xa = xb, 0, (y2 - y1) / (x2 - x1)) AS slope,
           y1 - cell_y * 250 + least(slope * (xa - x1), slope * (xb - x1)) AS low,
           y1 - cell_y * 250 + greatest(slope * (xa - x1), slope * (xb - x1)) AS high,
           least(greatest(low, 0), 250) AS a, least(greatest(high, 0), 250) AS b,
           (b - a) * (a + b) / 2 + 250 * (greatest(high, 250) - greatest(low, 250)) AS integral
    FROM edges JOIN signs USING (bas_id, ring_no) JOIN cells USING (bas_id)
), parts AS (
    SELECT bas_id, cell_x, cell_y,
           sum(sign * (xb - xa) * if(low = high, a, integral / (high - low))) AS part
    FROM stretches GROUP BY ALL
), daily AS MATERIALIZED (FROM @living_pop_daily)
SELECT bas_id, pop_date, sum(part) AS area_m2,
       sum(if(mean_pop IS NULL, 0, part)) AS covered_m2,
       sum(coalesce(mean_pop, 0) * part / 62500) AS population
FROM (FROM parts, (SELECT DISTINCT pop_date FROM daily))
LEFT JOIN daily USING (pop_date, cell_x, cell_y)
GROUP BY ALL
