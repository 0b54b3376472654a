WITH RECURSIVE heat AS MATERIALIZED (SELECT * FROM @grid_heatmap
), risky AS MATERIALIZED (
    FROM heat
    WHERE store_count >= 3 AND closure_rate > (SELECT sum(closed_count) / sum(store_count) FROM heat)
), reach(cell_x, cell_y, to_x, to_y) AS (
    SELECT cell_x, cell_y, cell_x, cell_y FROM risky
    UNION
    SELECT reach.cell_x, reach.cell_y, risky.cell_x, risky.cell_y
    FROM reach JOIN risky ON abs(risky.cell_x - to_x) + abs(risky.cell_y - to_y) = 1
)
SELECT reach.cell_x, reach.cell_y, min([to_x, to_y])[1] AS zone_x, min([to_x, to_y])[2] AS zone_y,
       count(*) AS zone_cells, sum(store_count)::BIGINT AS zone_stores,
       sum(closed_count) / sum(store_count) AS zone_closure_rate
FROM reach JOIN risky ON risky.cell_x = to_x AND risky.cell_y = to_y GROUP BY reach.cell_x, reach.cell_y
