WITH of_day AS (
    SELECT cell_x, cell_y, @number(spop) AS people FROM living_pop WHERE @date(ymd) = DATE '2024-01-01'
)
SELECT id, cell_x, cell_y, count(people) AS readings, avg(people) AS mean_pop
FROM @placed(stores) s LEFT JOIN of_day USING (cell_x, cell_y) GROUP BY ALL
