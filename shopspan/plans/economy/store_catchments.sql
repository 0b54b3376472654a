WITH trading AS (
    FROM stores
    WHERE business_type IS NOT NULL AND open_date <= DATE '2024-01-01'
      AND (close_date IS NULL OR close_date > DATE '2024-01-01')
), shops AS MATERIALIZED (FROM @placed(trading)
-- A cell's part of a circle is the sum, with signs, of the circle's areas up to the cell's corners.
), corners AS (
    SELECT id, business_type, s.cell_x + east AS cell_x, s.cell_y + north AS cell_y,
           greatest(least(((s.cell_x + east + i) * 250 - x) / 500, 1), -1) AS u,
           greatest(least(((s.cell_y + north + j) * 250 - y) / 500, 1), -1) AS v,
           if(i = j, 1, -1) * if(u * u + v * v <= 1, u * v, sign(u * v) / 2 * (
               abs(u) * sqrt(1 - u * u) + abs(v) * sqrt(1 - v * v) + asin(abs(u)) - acos(abs(v))
           )) AS area
    FROM shops s, range(-2, 3) a(east), range(-2, 3) b(north), range(2) c(i), range(2) d(j)
), parts AS (
    SELECT id, business_type, cell_x, cell_y, sum(area) * 500 * 500 / 62500 AS share FROM corners GROUP BY ALL
    HAVING greatest(min(u), -max(u), 0) ^ 2 + greatest(min(v), -max(v), 0) ^ 2 < 1
), known AS (
    SELECT id, share, mean_pop, sum(share) OVER (PARTITION BY business_type, cell_x, cell_y) AS claim
    FROM parts JOIN @living_pop_daily USING (cell_x, cell_y)
    WHERE pop_date = DATE '2024-01-01' AND mean_pop IS NOT NULL
)
SELECT id, business_type, coalesce(sum(share) * 62500 / (pi() * 500 * 500), 0) AS covered_share,
       coalesce(sum(mean_pop * share), 0) AS population,
       coalesce(sum(mean_pop * share / greatest(claim, 1)), 0) AS own_population
FROM shops LEFT JOIN known USING (id) GROUP BY ALL
