WITH current AS MATERIALIZED (
    SELECT x, y, is_closed FROM @located_permits p JOIN @permit_state_upsert s USING (ledger_no)
)
SELECT bas_id, count(*) FILTER (is_closed = 0) AS open_permits,
       count(*) FILTER (is_closed = 1) AS closed_permits, avg(is_closed) AS closure_rate
FROM @in_districts(current) WHERE bas_id IS NOT NULL GROUP BY bas_id
