WITH listed AS MATERIALIZED (FROM @address_gazetteer), lost AS MATERIALIZED (
    SELECT ledger_no, @refined_text(rdnwhladdr) AS address FROM @located_permits WHERE x IS NULL
)
SELECT ledger_no,
       CASE WHEN lat IS NULL THEN 'none' WHEN finding IN ('learned', 'overruled') THEN 'ledger'
            ELSE 'geocoder' END AS source,
       lat, lng
FROM lost LEFT JOIN listed USING (address)
