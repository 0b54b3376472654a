WITH typed AS (FROM @labelled_stores WHERE business_type IS NOT NULL
), shops AS MATERIALIZED (FROM @placed(typed)
-- Each closure is expected in equal parts of the shops of its cell that were then at risk.
), at_risk AS (
    SELECT b.id, 1 / count(*) OVER (PARTITION BY a.id) AS share
    FROM shops a JOIN shops b USING (cell_x, cell_y)
    WHERE a.event = 1 AND b.duration_days >= a.duration_days
), types AS (
    SELECT cell_x, cell_y, business_type, count(*) AS store_count, sum(event)::BIGINT AS o,
           coalesce(sum(share), 0) AS e
    FROM shops LEFT JOIN (SELECT id, sum(share) AS share FROM at_risk GROUP BY id) USING (id) GROUP BY ALL
), sides AS MATERIALIZED (
    SELECT a.*, sum(b.o) AS other_o, sum(b.e) AS other_e
    FROM types a JOIN types b USING (cell_x, cell_y)
    WHERE a.business_type <> b.business_type AND a.e > 0 AND b.e > 0 GROUP BY ALL
-- The p-value is the upper tail of a chi-square with one degree of freedom, by its power series.
), tests AS (
    SELECT cell_x, cell_y, business_type, o * other_e / nullif(e * other_o, 0) AS hazard_ratio,
           round(2 * (o * ln(greatest(o, 1) / e) + other_o * ln(greatest(other_o, 1) / other_e)), 12) / 2 AS h,
           1 - list_sum([exp((k + 0.5) * ln(greatest(h, 1e-300)) - h - lgamma(k + 1.5))
                         FOR k IN range(2 * h::INT + 100)]) AS p_value
    FROM sides
), ranked AS (SELECT *, p_value / cume_dist() OVER (ORDER BY p_value) AS ratio FROM tests
), corrected AS (SELECT *, min(ratio) OVER (ORDER BY p_value DESC) AS q_value FROM ranked)
SELECT cell_x, cell_y, business_type, store_count, o AS closures, e AS expected_closures, hazard_ratio,
       p_value, q_value,
       CASE WHEN q_value <= 0.05 THEN if(o > e, 'closes sooner', 'lasts longer') END AS finding
FROM types LEFT JOIN corrected USING (cell_x, cell_y, business_type)
