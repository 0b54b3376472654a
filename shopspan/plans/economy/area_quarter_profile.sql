WITH amounts AS (
    SELECT year_quarter, area_code, avg(amount) AS sales
    FROM @masked_sales_fill WHERE industry_code = 'CS100001' GROUP BY ALL
), counts AS (
    SELECT year_quarter, area_code, avg(store_count) AS store_count FROM @area_store_counts GROUP BY ALL
), traffic AS (
    SELECT stdr_yyqu_cd AS year_quarter, trdar_cd AS area_code,
           avg(@number(tot_flpop_co)) AS foot_traffic
    FROM area_traffic GROUP BY ALL
)
SELECT *, sales / nullif(store_count, 0) AS sales_per_store
FROM amounts FULL JOIN counts USING (year_quarter, area_code)
             FULL JOIN traffic USING (year_quarter, area_code)
WHERE year_quarter IS NOT NULL AND area_code IS NOT NULL
