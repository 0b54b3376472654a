SELECT ledger_no AS id, bplcnm AS store_name, uptaenm AS business_type, rdnwhladdr AS address,
       lon, lat, @date(apvpermymd) AS open_date, @date(dcbymd) AS close_date,
       (date_diff('month', open_date, close_date) - (day(close_date) < day(open_date))::INT)::INT
           AS duration_months,
       @closed_flag = 1 AS is_closed
FROM @located_permits
WHERE coalesce(length(bplcnm), 0) <= 200 AND coalesce(length(uptaenm), 0) <= 100
