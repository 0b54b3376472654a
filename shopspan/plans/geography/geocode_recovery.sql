WITH lost AS (
    SELECT *, lng AS wgs_lon, lat AS wgs_lat FROM @address_geocoding
    WHERE ledger_no IN (SELECT ledger_no FROM @located_permits WHERE x IS NULL)
), found AS MATERIALIZED (SELECT * FROM @in_metres(lost))
SELECT ledger_no, bas_id, lat, lng,
       CASE WHEN bas_id IS NOT NULL THEN 'mapped' WHEN lat IS NOT NULL THEN 'no_district'
            ELSE 'no_answer' END AS outcome
FROM @in_districts(found)
