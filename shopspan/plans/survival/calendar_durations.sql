SELECT id, (date_diff('month', open_date, close_date) - (day(close_date) < day(open_date))::INT)::INT
               AS duration_months,
       coalesce(is_closed, false) AS is_closed
FROM stores
