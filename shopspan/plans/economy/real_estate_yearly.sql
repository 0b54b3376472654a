SELECT year, count(*) AS subtotal_rows, avg(reading) AS real_estate_index
FROM @macro_csv_load WHERE series = 'real_estate' AND region_2 = '소계' GROUP BY year
