WITH shops AS MATERIALIZED (
    SELECT x, y, year(open_date) AS opened, year(close_date) AS closed
    FROM @placed(stores) WHERE coalesce(close_date, open_date) >= open_date
), shop_years AS (
    SELECT *, unnest(generate_series(2006, 2025))::INT AS year
    FROM @in_districts(shops) WHERE bas_id IS NOT NULL
)
SELECT bas_id, year, count(*) FILTER (opened = year) AS openings,
       count(*) FILTER (closed = year) AS closures,
       count(*) FILTER (opened <= year AND (closed IS NULL OR closed > year)) AS trading
FROM shop_years GROUP BY bas_id, year
