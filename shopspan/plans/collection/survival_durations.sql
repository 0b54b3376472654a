SELECT origin, row_no, @date(permit_ymd) AS open_date, @date(close_ymd) AS close_date,
       coalesce(close_date, DATE '2026-05-01') AS end_date,
       (end_date - open_date) / 30.44e0 AS survival_months, is_closed,
       is_closed = 1 AND close_date IS NULL AS end_imputed
FROM @unified_stores
