WITH stations AS MATERIALIZED (
    FROM @placed(poi) p LEFT JOIN poi_dates ON poi_id = p.id WHERE poi_type = 'subway'
)
SELECT a.id, a.open_date, min(@distance) AS dist_nearest_subway
FROM @placed(stores) a LEFT JOIN stations b
  ON (b.open_date IS NULL OR b.open_date <= a.open_date)
 AND (b.close_date IS NULL OR b.close_date > a.open_date)
WHERE a.open_date IS NOT NULL
GROUP BY a.id, a.open_date
