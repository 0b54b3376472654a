WITH shops AS MATERIALIZED (
    SELECT *, least(close_date, DATE '2026-05-01') AS last_day FROM @placed(stores)
), stations AS MATERIALIZED (
    FROM @placed(poi) p LEFT JOIN poi_dates ON poi_id = p.id WHERE poi_type = 'subway'
), years AS (
    SELECT *, unnest(generate_series(year(open_date), year(last_day - 1)))::INT AS year
    FROM shops WHERE open_date < last_day AND (close_date IS NOT NULL OR is_closed IS NOT TRUE)
), episodes AS MATERIALIZED (
    SELECT *, greatest(open_date, make_date(year, 1, 1)) AS first_day,
           least(last_day, make_date(year + 1, 1, 1)) AS end_day
    FROM years
), rivals AS (
    SELECT a.id, a.year, count(*) AS trading
    FROM episodes a JOIN shops b ON a.business_type = b.business_type AND a.id <> b.id
    WHERE b.open_date <= first_day AND coalesce(b.close_date > first_day, true) AND @distance <= 500
    GROUP BY ALL
), nearest AS (
    SELECT a.id, a.year, min(@distance) AS dist_nearest_subway
    FROM episodes a JOIN stations b
      ON coalesce(b.open_date <= first_day, true) AND coalesce(b.close_date > first_day, true)
    GROUP BY ALL
)
SELECT id, year, business_type, (first_day - open_date) / 30.44e0 AS entry,
       (end_day - open_date) / 30.44e0 AS duration,
       coalesce(is_closed AND close_date = end_day, false)::INT AS event,
       coalesce(trading, 0) AS trading_500m, dist_nearest_subway
FROM episodes LEFT JOIN rivals USING (id, year) LEFT JOIN nearest USING (id, year)
