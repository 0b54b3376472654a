WITH typed AS (SELECT *, @date(ymd) AS pop_date, @number(spop) AS people FROM living_pop
), current AS (
    FROM typed WHERE pop_date IS NOT NULL AND hh IS NOT NULL AND cell_x IS NOT NULL AND cell_y IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pop_date, hh, cell_x, cell_y
                               ORDER BY fetched_at DESC, people DESC NULLS LAST) = 1
)
SELECT pop_date, cell_x, cell_y, count(*) AS hour_count, count(*) - count(people) AS masked_hours,
       avg(people) AS mean_pop
FROM current GROUP BY ALL
