WITH closed AS (FROM @labelled_stores WHERE event = 1
), past AS (FROM closed WHERE year(open_date) < 2015
), later AS (
    SELECT business_type, duration,
           coalesce((SELECT avg(duration) FROM past WHERE business_type IS NOT DISTINCT FROM c.business_type),
                    (SELECT avg(duration) FROM past)) AS predicted
    FROM closed c WHERE year(open_date) >= 2015
)
SELECT business_type, count(*) AS test_rows, max(predicted) AS predicted_months,
       sqrt(avg((duration - predicted) ^ 2)) AS rmse,
       (SELECT sqrt(avg((duration - predicted) ^ 2)) FROM later) AS overall_rmse
FROM later GROUP BY business_type
