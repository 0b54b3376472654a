WITH sources (table_name, service, landed_in, text_fields, integer_fields) AS (
    VALUES ('permits', 'LOCALDATA_072405', 'api', ['MGTNO'], []),
           ('portal_stores', 'portal', 'api', ['bizesId'], []),
           ('area_sales', 'VwsmTrdarSelngQq', 'area', ['STDR_YYQU_CD', 'TRDAR_CD', 'SVC_INDUTY_CD'], []),
           ('area_traffic', 'VwsmTrdarFlpopQq', 'area', ['STDR_YYQU_CD', 'TRDAR_CD'], []),
           ('living_pop', 'SPOP_LOCAL_RESD_JACHI', 'area', ['YMD'], ['HH', 'CELL_X', 'CELL_Y'])
), landed AS MATERIALIZED (
    SELECT 'api' AS landed_in, * FROM @checked_pages
    UNION ALL SELECT 'area', * FROM (WITH api_pages AS (FROM area_pages) FROM @checked_pages)
), unreadable AS (
    SELECT landed_in, service, crawl_id, page_no FROM landed WHERE service = 'portal'
    GROUP BY ALL HAVING bool_and(outcome IN ('no_answer', 'not_json'))
), listed AS (
    SELECT landed_in, service, crawl_id, unnest(arg_max(records, page_id)) AS record
    FROM landed p
    WHERE outcome = 'sound' AND NOT EXISTS (
        FROM unreadable u
        WHERE (u.landed_in, u.service, u.crawl_id) = (p.landed_in, p.service, p.crawl_id)
          AND u.page_no < p.page_no)
    GROUP BY landed_in, service, crawl_id, page_no
), subjects AS (
    SELECT table_name, crawl_id,
           [nullif(record ->> field, '') FOR field IN text_fields]
           || [if(json_type(record, field) LIKE '%BIGINT', try_cast(record ->> field AS INT)::TEXT, NULL)
               FOR field IN integer_fields] AS subject
    FROM listed JOIN sources USING (landed_in, service)
), kept AS (
    FROM subjects
    QUALIFY list_count(subject) < len(subject)
         OR crawl_id = max(crawl_id) OVER (PARTITION BY table_name, subject)
)
SELECT table_name, count(crawl_id) AS row_count
FROM sources LEFT JOIN kept USING (table_name) GROUP BY table_name
