SELECT 'permit' AS origin, ledger_no AS row_no, mgtno AS store_id, bplcnm AS store_name,
       @number(x) AS lon, @number(y) AS lat, apvpermymd AS permit_ymd, dcbymd AS close_ymd,
       @closed_flag AS is_closed
FROM permits WHERE x IS DISTINCT FROM '' AND y IS DISTINCT FROM ''
UNION ALL
SELECT 'portal', item_no, bizesid, bizesnm, if(isfinite(lon), lon, NULL),
       if(isfinite(lat), lat, NULL), '20200101', NULL, 0
FROM portal_stores WHERE indslclscd = 'I2'
