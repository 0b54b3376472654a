WITH gathered AS (
    SELECT origin, is_closed, count(*) AS collected,
           count(*) FILTER (lon IS NOT NULL AND lat IS NOT NULL) AS with_coords
    FROM @unified_stores GROUP BY ALL
)
SELECT origin, is_closed, collected, with_coords, count(row_no) AS joined_rows,
       count(bas_id) AS mapped_rows, count(DISTINCT row_no) FILTER (bas_id IS NOT NULL) AS mapped_stores,
       mapped_rows / nullif(joined_rows, 0) AS mapped_share
FROM gathered LEFT JOIN @store_districts d USING (origin, is_closed)
GROUP BY origin, is_closed, collected, with_coords
