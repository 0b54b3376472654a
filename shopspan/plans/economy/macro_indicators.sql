WITH carried AS (
    SELECT *, last_value(reading IGNORE NULLS) OVER (PARTITION BY series ORDER BY year, line_no) AS v
    FROM @macro_csv_load WHERE series <> 'real_estate'
)
SELECT series, line_no, year, coalesce(reading, 0) AS reading,
       CASE WHEN series = 'interest_rate' THEN coalesce(reading - lag(reading) OVER w, 0) END AS delta,
       CASE WHEN series <> 'cpi'
            THEN if(count(reading) OVER w = 3, reading - avg(reading) OVER w, 0) END AS avg_gap,
       CASE WHEN series <> 'interest_rate'
            THEN coalesce((v / nullif(lag(v) OVER w, 0) - 1) * 100, 0) END AS growth
FROM carried WINDOW w AS (PARTITION BY series ORDER BY year, line_no ROWS 2 PRECEDING)
