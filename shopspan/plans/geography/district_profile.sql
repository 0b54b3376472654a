WITH shops AS MATERIALIZED (
    SELECT x, y, business_type, is_closed, mean_pop
    FROM @placed(stores) s JOIN @store_living_pop p USING (id)
), places AS MATERIALIZED (SELECT x, y, poi_type FROM @placed(poi)
), by_shops AS (
    SELECT bas_id, count(x) AS store_count, count(*) FILTER (is_closed) AS closed_count,
           count(DISTINCT business_type) AS business_types, avg(mean_pop) AS mean_pop
    FROM districts LEFT JOIN @in_districts(shops) s USING (bas_id) GROUP BY bas_id
), by_places AS (
    SELECT bas_id, count(x) AS poi_count, count(*) FILTER (poi_type = 'subway') AS subway_count
    FROM districts LEFT JOIN @in_districts(places) p USING (bas_id) GROUP BY bas_id
)
SELECT bas_id, store_count, closed_count, business_types, poi_count, subway_count, mean_pop
FROM by_shops JOIN by_places USING (bas_id)
