WITH asked AS (
    SELECT DISTINCT request_id, business_type, lng AS lon, lat
    FROM predict_requests WHERE business_type IS NOT NULL
), sites AS MATERIALIZED (FROM @placed(asked)
), rivals AS (
    SELECT request_id, business_type, count(*) FILTER (@distance <= 100) AS cnt_competitor_100m,
           count(*) FILTER (@distance <= 500) AS cnt_competitor_500m
    FROM sites a LEFT JOIN @placed(stores) b USING (business_type) GROUP BY ALL
), stations AS (
    SELECT request_id, count(*) FILTER (@distance <= 500) AS cnt_subway_500m,
           min(@distance) AS dist_nearest_subway
    FROM sites a LEFT JOIN @placed(poi) b ON poi_type = 'subway' GROUP BY ALL
)
SELECT * FROM rivals JOIN stations USING (request_id)
