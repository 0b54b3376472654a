WITH indicators AS MATERIALIZED (FROM @macro_indicators)
SELECT m.*, real_estate_index, rate.reading AS interest_rate, rate.delta AS ir_delta,
       rate.avg_gap AS ir_3y_avg_diff, prices.reading AS cpi, prices.growth AS cpi_growth_rate,
       wage.reading AS min_wage_hourly, wage.growth AS wage_growth_rate,
       wage.avg_gap AS wage_3y_avg_diff
FROM @master_table m
LEFT JOIN @real_estate_yearly property ON property.year = open_year
LEFT JOIN indicators rate ON rate.year = open_year AND rate.series = 'interest_rate'
LEFT JOIN indicators prices ON prices.year = open_year AND prices.series = 'cpi'
LEFT JOIN indicators wage ON wage.year = open_year AND wage.series = 'min_wage'
