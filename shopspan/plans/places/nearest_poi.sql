SELECT a.id, b.poi_type, min((@distance, b.id))[2] AS poi_id, min(@distance) AS distance_m
FROM @placed(stores) a JOIN @placed(poi) b ON b.poi_type IS NOT NULL GROUP BY ALL
