WITH shops AS (FROM @labelled_stores), around AS (
    SELECT a.id, a.event, a.duration / 12 AS years, b.poi_type, min(@distance) <= 250 AS near
    FROM @placed(shops) a JOIN @placed(poi) b ON b.poi_type IS NOT NULL GROUP BY ALL
)
SELECT poi_type, count(*) FILTER (near) AS near_stores, count(*) FILTER (NOT near) AS other_stores,
       sum(event) FILTER (near) / sum(years) FILTER (near) AS near_rate,
       sum(event) FILTER (NOT near) / sum(years) FILTER (NOT near) AS other_rate,
       near_rate / nullif(other_rate, 0) AS rate_ratio
FROM around GROUP BY poi_type
