SELECT page_id, record_no, 'permit' AS origin, mgtno AS store_id, bplcnm AS store_name,
       @number(x) AS lon, @number(y) AS lat, apvpermymd AS permit_ymd, dcbymd AS close_ymd,
       @closed_flag AS is_closed
FROM @permit_page_rows p JOIN @page_records('LOCALDATA_072405') r USING (page_id, record_no)
WHERE json_exists(record, '$.X') AND json_exists(record, '$.Y')
  AND x IS DISTINCT FROM '' AND y IS DISTINCT FROM ''
UNION ALL
SELECT page_id, record_no, 'portal', bizesid, bizesnm, lon, lat, '20200101', NULL, 0
FROM @portal_page_rows
