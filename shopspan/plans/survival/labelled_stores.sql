-- The shops observed for a day or more, with their duration and event.
SELECT *, (coalesce(close_date, DATE '2026-05-01') - open_date)::INT AS duration_days,
       duration_days / 30.44e0 AS duration, coalesce(is_closed, false)::INT AS event
FROM stores WHERE duration_days > 0
