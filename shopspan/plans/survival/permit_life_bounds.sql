WITH sightings AS MATERIALIZED (
    SELECT mgtno, @closed_flag AS is_closed, make_timestamp(epoch_us(updatedt))::DATE AS seen
    FROM permits WHERE seen < DATE '2026-05-01'
), shops AS (
    SELECT p.*, uptaenm AS business_type, DATE '2026-05-01' AS as_of,
           CASE WHEN is_closed = 0 THEN 'trading'
                WHEN open_date < close_date AND close_date <= as_of THEN 'dated'
                ELSE 'undated' END AS evidence,
           greatest(open_date, (SELECT max(seen) FROM sightings s
                                WHERE s.mgtno = p.mgtno AND s.is_closed = 0)) AS trading
    FROM @permit_state_upsert p JOIN permits USING (ledger_no)
), bounded AS (
    SELECT *, (SELECT min(seen) FROM sightings s
               WHERE s.mgtno = shops.mgtno AND s.is_closed = 1 AND seen > trading) AS closed
    FROM shops WHERE open_date < as_of
)
SELECT mgtno, business_type, open_date, evidence,
       (CASE evidence WHEN 'trading' THEN as_of WHEN 'dated' THEN close_date ELSE trading END
        - open_date) / 30.44e0 AS y_lower,
       CASE evidence WHEN 'trading' THEN 'inf'::DOUBLE
            WHEN 'dated' THEN (close_date - open_date) / 30.44e0
            ELSE (coalesce(closed, as_of) - open_date) / 30.44e0 END AS y_upper
FROM bounded
