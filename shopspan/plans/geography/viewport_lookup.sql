WITH views AS (
    SELECT DISTINCT request_id, unnest(['stores', 'poi']) AS layer, lng, lat FROM predict_requests
    WHERE lng BETWEEN 122 AND 135 AND lat BETWEEN 28 AND 41
), points AS (
    FROM (SELECT 'stores' AS layer, id, business_type AS kind, lon, lat FROM stores
          UNION ALL SELECT 'poi', id, poi_type, lon, lat FROM poi)
    WHERE lon BETWEEN 122 AND 135 AND lat BETWEEN 28 AND 41
)
SELECT request_id, v.layer, count(id) AS row_count, count(DISTINCT kind) AS type_count,
       min(id) AS min_id, max(id) AS max_id, avg(lon) AS mean_lon, avg(p.lat) AS mean_lat
FROM views v LEFT JOIN points p
  ON p.layer = v.layer AND lon BETWEEN lng - 1 / 256 AND lng + 1 / 256
 AND p.lat BETWEEN v.lat - 1 / 256 AND v.lat + 1 / 256
GROUP BY ALL
