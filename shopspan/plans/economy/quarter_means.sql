WITH sales AS (
    SELECT stdr_yyqu_cd AS year_quarter, count(*) AS n, avg(@number(thsmon_selng_amt)) AS mean
    FROM area_sales WHERE svc_induty_cd = 'CS100001' GROUP BY ALL
), traffic AS (
    SELECT stdr_yyqu_cd AS year_quarter, count(*) AS n,
           if(count(tot_flpop_co) > 0, avg(@number(tot_flpop_co)), avg(@number(resdnt_popltn_cnt))) AS mean
    FROM area_traffic GROUP BY ALL
)
SELECT year_quarter, coalesce(sales.n, 0) AS sales_rows, sales.mean AS sales_mean,
       coalesce(traffic.n, 0) AS traffic_rows, traffic.mean AS traffic_mean
FROM sales FULL JOIN traffic USING (year_quarter) WHERE year_quarter IS NOT NULL
