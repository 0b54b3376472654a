SELECT page_id, record_no, record ->> 'STDR_YYQU_CD' AS year_quarter,
       record ->> 'TRDAR_CD' AS area_code, @number(record ->> 'STOR_CO') AS store_count
FROM @page_records('VwsmTrdarStorQq') WHERE (record ->> 'SVC_INDUTY_CD') = 'CS100001'
