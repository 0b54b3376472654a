SELECT bas_id, count(store_id) AS competitor_cnt, avg(is_closed) AS closure_rate
FROM @store_districts WHERE bas_id IS NOT NULL GROUP BY bas_id HAVING competitor_cnt >= 3
