-- The relation $1, which has x and y, once per district it is inside, or once with a null bas_id.
WITH edges AS MATERIALIZED (SELECT * FROM @district_edges
), boxes AS (
    SELECT bas_id, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM edges GROUP BY bas_id
), in_box AS MATERIALIZED (
    SELECT x, y, bas_id FROM (SELECT DISTINCT x, y FROM $1)
    JOIN boxes ON x BETWEEN west AND east AND y BETWEEN south AND north
), sides AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM in_box JOIN edges USING (bas_id) WHERE y BETWEEN least(y1, y2) AND greatest(y1, y2)
), enclosed AS (
    SELECT x, y, bas_id FROM sides GROUP BY x, y, bas_id
    HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND side * (y2 - y1) > 0) % 2 = 1
       AND NOT bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT * FROM $1 LEFT JOIN enclosed USING (x, y)
