WITH typed AS (
    SELECT stdr_yyqu_cd AS year_quarter, trdar_cd AS area_code, svc_induty_cd AS industry_code,
           @number(thsmon_selng_amt) AS own
    FROM area_sales
), grouped AS (
    SELECT *, coalesce(own, CASE WHEN year_quarter IS NOT NULL AND area_code IS NOT NULL
                                 THEN avg(own) OVER (PARTITION BY year_quarter, area_code) END) AS filled
    FROM typed
)
SELECT year_quarter, area_code, industry_code, coalesce(filled, avg(filled) OVER ()) AS amount,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN filled IS NOT NULL THEN 'group' ELSE 'overall' END
           AS filled_from
FROM grouped
