SELECT service, outcome, count(*) AS fetches, count(DISTINCT (crawl_id, page_no)) AS distinct_pages,
       sum(if(outcome = 'sound', len(records), 0))::BIGINT AS records
FROM @checked_pages GROUP BY service, outcome
