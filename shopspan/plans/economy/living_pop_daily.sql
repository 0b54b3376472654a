SELECT @date(ymd) AS pop_date, cell_x, cell_y, count(*) AS readings,
       count(*) - count(@number(spop)) AS masked, avg(@number(spop)) AS mean_pop,
       max(@number(spop)) AS peak_pop
FROM living_pop WHERE pop_date IS NOT NULL AND cell_x IS NOT NULL AND cell_y IS NOT NULL GROUP BY ALL
