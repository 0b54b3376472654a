WITH amenities AS (
    SELECT a.id, min(@distance) FILTER (poi_type = 'subway') AS dist_nearest_subway,
           count(*) FILTER (poi_type = 'subway' AND @distance <= 500) AS cnt_subway_500m,
           min(@distance) FILTER (poi_type = 'kindergarten') AS dist_nearest_kindergarten,
           count(*) FILTER (poi_type = 'mart' AND @distance <= 1000) AS cnt_supermarket_1km
    FROM @placed(stores) a LEFT JOIN @placed(poi) b ON poi_type IN ('subway', 'kindergarten', 'mart')
    GROUP BY a.id
)
SELECT id, dist_nearest_subway, cnt_subway_500m, dist_nearest_kindergarten, cnt_competitor_100m,
       cnt_supermarket_1km
FROM stores LEFT JOIN amenities USING (id) LEFT JOIN @competitor_counts c USING (id)
