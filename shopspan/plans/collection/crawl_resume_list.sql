WITH landed AS (SELECT *, @number(total) AS stated FROM @checked_pages WHERE page_size >= 1
), crawls AS (
    SELECT crawl_id, service, page_size,
           max(stated) FILTER (outcome = 'sound' AND stated >= 0 AND stated = floor(stated)) AS total
    FROM landed GROUP BY ALL
), needed AS (
    SELECT crawl_id, service, page_size,
           unnest(generate_series(1, coalesce(ceil(total / page_size), 1)::BIGINT))::INT AS page_no
    FROM crawls
)
SELECT crawl_id, service, page_size, page_no, (page_no - 1)::BIGINT * page_size + 1 AS first_row,
       page_no::BIGINT * page_size AS last_row, count(page_id) AS failed_fetches
FROM needed LEFT JOIN landed USING (crawl_id, service, page_size, page_no)
GROUP BY crawl_id, service, page_size, page_no HAVING count(*) FILTER (outcome = 'sound') = 0
