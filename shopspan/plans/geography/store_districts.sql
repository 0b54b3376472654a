WITH located AS MATERIALIZED (SELECT * FROM @located_stores)
SELECT origin, row_no, bas_id, store_id, is_closed FROM @in_districts(located)
