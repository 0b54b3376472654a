WITH means AS (FROM @quarter_means WHERE year_quarter = '20241'
), mapped AS (
    SELECT *, CASE WHEN regexp_matches(bas_id, '^[0-9]{3}') THEN left(bas_id, 3)::INT END AS region,
           count(*) OVER (PARTITION BY bas_id) AS local_competitors
    FROM @store_districts WHERE bas_id IS NOT NULL
), with_means AS (
    SELECT *, coalesce((SELECT sales_mean FROM means), 0) AS sales,
           coalesce((SELECT traffic_mean FROM means), 0) AS traffic
    FROM mapped
)
SELECT origin, row_no, bas_id, m.store_id, store_name, m.is_closed,
       coalesce(survival_months, 0) AS survival_months, coalesce(year(open_date), 2020)::INT AS open_year,
       2026 - open_year AS store_age, local_competitors,
       sales * (1 + 0.05e0 * coalesce(region % 10 - 5, 0)) AS avg_sales,
       traffic * (1 + 0.1e0 * coalesce(region % 7 - 3, 0)) AS pop_density,
       local_competitors / greatest(store_age, 1) AS saturation,
       avg_sales / local_competitors AS sales_per_store
FROM with_means m JOIN @unified_stores u USING (origin, row_no)
                  JOIN @survival_durations d USING (origin, row_no)
