WITH named AS MATERIALIZED (
    SELECT *, nullif(lower(replace(store_name, ' ', '')), '') AS name
    FROM @located_stores WHERE x IS NOT NULL
)
SELECT a.row_no AS item_no, a.store_id,
       count(*) FILTER (@distance <= 10 AND b.is_closed = 0) AS open_permits,
       count(*) FILTER (@distance <= 10 AND b.is_closed = 1) AS closed_permits,
       CASE WHEN open_permits > 0 THEN 'also_open' WHEN closed_permits > 0 THEN 'closed_in_ledger'
            ELSE 'only_listed' END AS outcome
FROM named a LEFT JOIN named b ON a.name = b.name AND b.origin = 'permit'
WHERE a.origin = 'portal' GROUP BY a.row_no, a.store_id
