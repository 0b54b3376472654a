WITH quarters AS (
    SELECT year_quarter, coalesce(sales_mean, 0) AS sales, coalesce(traffic_mean, 0) AS traffic,
           last_day(make_date(year_quarter[:4]::INT, 3 * year_quarter[5]::INT, 1)) AS as_of
    FROM @quarter_means
    WHERE regexp_full_match(year_quarter, '[0-9]{4}[1-4]') AND year_quarter[:4] BETWEEN '1678' AND '2261'
), stores AS (
    SELECT origin, row_no, bas_id, m.is_closed, open_year, open_date, close_date,
           CASE WHEN regexp_matches(bas_id, '^[0-9]{3}') THEN bas_id[:3]::INT END AS region
    FROM @master_table m JOIN @survival_durations USING (origin, row_no)
), history AS (
    SELECT year_quarter, origin, row_no, bas_id, as_of,
           if(close_date > as_of, 0, is_closed) AS is_closed,
           coalesce((least(close_date, as_of) - open_date) / 30.44::DOUBLE, 0) AS survival_months,
           open_year, year(as_of) - open_year AS store_age,
           count(*) OVER (PARTITION BY year_quarter, bas_id) AS local_competitors,
           sales * (1 + 0.05 * coalesce(region % 10 - 5, 0)) AS avg_sales,
           traffic * (1 + 0.1 * coalesce(region % 7 - 3, 0)) AS pop_density
    FROM stores JOIN quarters ON open_date IS NULL OR open_date <= as_of
)
SELECT *, local_competitors / greatest(store_age, 1) AS saturation,
       avg_sales / local_competitors AS sales_per_store
FROM history
