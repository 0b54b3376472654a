WITH answers AS (SELECT ledger_no, outcome, lng AS wgs_lon, lat AS wgs_lat FROM @address_refinement),
compared AS (
    SELECT outcome, a.x IS NOT NULL AND b.x IS NULL AS is_recovered, @distance AS metres
    FROM @in_metres(answers) a JOIN @located_permits b USING (ledger_no)
)
SELECT outcome, count(*) AS permit_count, count(*) FILTER (is_recovered) AS recovered,
       count(metres) AS compared, avg((metres <= 100)::INT) AS agreement, avg(metres) AS mean_metres
FROM compared GROUP BY outcome
