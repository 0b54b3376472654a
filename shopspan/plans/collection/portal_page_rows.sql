WITH unreadable AS (
    SELECT crawl_id, page_no FROM @checked_pages WHERE service = 'portal'
    GROUP BY crawl_id, page_no HAVING bool_and(outcome IN ('no_answer', 'not_json'))
)
SELECT page_id, record_no, crawl_id, page_no, record ->> 'bizesId' AS bizesid,
       record ->> 'bizesNm' AS bizesnm, @number(record ->> 'lon') AS lon,
       @number(record ->> 'lat') AS lat
FROM @page_records('portal') r
WHERE (record ->> 'indsLclsCd') = 'I2'
  AND NOT EXISTS (FROM unreadable u WHERE u.crawl_id = r.crawl_id AND u.page_no < r.page_no)
