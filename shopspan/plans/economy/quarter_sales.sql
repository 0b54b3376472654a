SELECT stdr_yyqu_cd AS year_quarter, trdar_cd AS area_code, @number(thsmon_selng_amt) AS amount,
       amount IS NULL AS masked
FROM area_sales WHERE svc_induty_cd = 'CS100001' AND stdr_yyqu_cd <> ''
