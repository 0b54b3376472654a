SELECT a.id, b.poi_type, count(*) FILTER (@distance <= 100) AS cnt_100m,
       count(*) FILTER (@distance <= 500) AS cnt_500m, count(*) FILTER (@distance <= 1000) AS cnt_1km
FROM @placed(stores) a JOIN @placed(poi) b ON b.poi_type IS NOT NULL GROUP BY ALL
