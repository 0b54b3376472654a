WITH latest AS (
    SELECT crawl_id, page_no, max(page_id) AS page_id FROM @checked_pages
    WHERE service = 'LOCALDATA_072405' AND outcome = 'sound' GROUP BY ALL
)
SELECT crawl_id, page_no, record_no, page_id, mgtno, @closed_flag AS is_closed
FROM latest JOIN @permit_page_rows r USING (page_id)
