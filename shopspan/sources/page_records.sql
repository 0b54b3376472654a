-- The records on the sound pages of the service $1.
SELECT page_id, crawl_id, page_no, generate_subscripts(records, 1)::INT AS record_no,
       unnest(records) AS record
FROM @checked_pages WHERE service = $1 AND outcome = 'sound'
