SELECT id, open_date, close_date, coalesce(is_closed, false) AS is_closed,
       year(open_date)::INT AS open_year, open_year >= 2015 AS is_test
FROM stores WHERE open_date IS NOT NULL
