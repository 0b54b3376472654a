WITH scores AS (
    SELECT is_closed, unnest(['store_age', 'local_competitors', 'saturation']) AS score_name,
           unnest([store_age, local_competitors, saturation]) AS score
    FROM @master_table
), ranked AS (
    SELECT *, score > avg(score) OVER (PARTITION BY score_name) AS predicted,
           rank() OVER (PARTITION BY score_name ORDER BY score)
             + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT score_name, count(*) FILTER (is_closed = 1) AS closed_rows,
       count(*) FILTER (is_closed = 0) AS open_rows,
       if(closed_rows = 0, 1, open_rows / closed_rows) AS class_ratio,
       (sum(mid_rank * is_closed) - closed_rows * (closed_rows + 1) / 2)
         / nullif(closed_rows * open_rows, 0) AS auc,
       avg((predicted = (is_closed = 1))::INT) AS accuracy
FROM (SELECT unnest(['store_age', 'local_competitors', 'saturation']) AS score_name)
LEFT JOIN ranked USING (score_name) GROUP BY score_name
