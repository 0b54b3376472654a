WITH collected AS (SELECT * EXCLUDE (row_no) FROM @unified_stores),
     sales AS (FROM area_sales WHERE stdr_yyqu_cd = '20241' AND svc_induty_cd = 'CS100001'),
     traffic AS (FROM area_traffic WHERE stdr_yyqu_cd = '20241'),
     readings AS (FROM living_pop WHERE @date(ymd) = DATE '2024-01-01')
SELECT 'stores' AS dataset, count(*) AS row_count, count(DISTINCT r) AS distinct_rows FROM collected r
UNION ALL SELECT 'sales', count(*), count(DISTINCT r) FROM sales r
UNION ALL SELECT 'pop', count(*), count(DISTINCT r) FROM traffic r
UNION ALL SELECT 'living_pop', count(*), count(DISTINCT r) FROM readings r
