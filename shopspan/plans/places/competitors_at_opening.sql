WITH shops AS MATERIALIZED (FROM @placed(stores) WHERE open_date IS NOT NULL)
SELECT a.id, a.open_date,
       count(*) FILTER (@distance <= 500 AND (b.close_date IS NULL OR b.close_date > a.open_date))
           AS trading_500m,
       count(*) FILTER (@distance <= 500 AND b.close_date <= a.open_date) AS closed_before_500m
FROM shops a LEFT JOIN shops b
  ON a.business_type = b.business_type AND a.id <> b.id AND b.open_date <= a.open_date
GROUP BY a.id, a.open_date
