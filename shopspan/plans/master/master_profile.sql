WITH years AS (
    SELECT open_year, count(*) AS store_rows, count(*) FILTER (is_closed = 0) AS open_rows,
           count(*) FILTER (is_closed = 1) AS closed_rows
    FROM @master_table GROUP BY open_year
)
SELECT *, min(open_year) OVER () AS first_year, max(open_year) OVER () AS last_year,
       (sum(open_rows) OVER ())::BIGINT AS total_open, (sum(closed_rows) OVER ())::BIGINT AS total_closed
FROM years
