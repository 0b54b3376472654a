WITH shops AS MATERIALIZED (SELECT id, business_type, x, y FROM @placed(stores))
SELECT a.id, a.business_type, count(*) FILTER (@distance <= 100) AS cnt_competitor_100m,
       count(*) FILTER (@distance <= 500) AS cnt_competitor_500m
FROM shops a LEFT JOIN shops b ON a.business_type = b.business_type AND a.id <> b.id GROUP BY ALL
