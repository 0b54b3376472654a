WITH ballots AS MATERIALIZED (
    SELECT @refined_text(rdnwhladdr) AS address, ledger_no, x, y, lat, lon AS lng,
           floor(x / 50) AS square_x, floor(y / 50) AS square_y
    FROM @located_permits WHERE x IS NOT NULL AND address <> ''
    QUALIFY coalesce(mgtno, '') = '' OR row_number() OVER (
        PARTITION BY address, mgtno ORDER BY updatedt DESC NULLS LAST, ledger_no DESC) = 1
), tallied AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY address) AS cast_votes,
           count(*) OVER (PARTITION BY address, x, y) AS on_spot,
           count(*) OVER square AS in_square, max(ledger_no) OVER square AS last_in_square
    FROM ballots WINDOW square AS (PARTITION BY address, square_x, square_y)
), supported AS (
    SELECT s.address, s.square_x, s.square_y, count(*) AS nearby
    FROM (SELECT DISTINCT address, square_x, square_y FROM ballots) s
    JOIN ballots v ON v.address = s.address
        AND abs(v.square_x - s.square_x) <= 1 AND abs(v.square_y - s.square_y) <= 1
    GROUP BY ALL
), agreed AS MATERIALIZED (
    FROM tallied JOIN supported USING (address, square_x, square_y)
    QUALIFY row_number() OVER (PARTITION BY address
        ORDER BY nearby DESC, in_square DESC, last_in_square DESC, on_spot DESC, ledger_no DESC) = 1
), latest_answers AS MATERIALIZED (
    SELECT @refined_text(address) AS refined, @number(geo_point.y) AS lat, @number(geo_point.x) AS lon
    FROM geocodes WHERE status = 'OK' AND lat IS NOT NULL AND lon IS NOT NULL AND refined <> ''
    QUALIFY row_number() OVER (PARTITION BY refined ORDER BY fetched_at DESC, lon, lat) = 1
), judged AS (
    SELECT coalesce(a.address, b.refined) AS address,
           coalesce(cast_votes, 0) AS votes, coalesce(nearby, 0) AS support,
           round(@distance)::BIGINT AS gap_m,
           CASE WHEN votes = 0 THEN 'unchecked' WHEN 2 * support <= votes THEN 'scattered'
                WHEN b.x IS NULL THEN 'learned' WHEN gap_m <= 100 THEN 'confirmed'
                WHEN support > 1 THEN 'overruled' ELSE 'disputed' END AS finding,
           if(finding IN ('learned', 'overruled'), a.lat, b.lat) AS lat,
           if(finding IN ('learned', 'overruled'), a.lng, b.lon) AS lng
    FROM agreed a FULL JOIN @placed(latest_answers) b ON b.refined = a.address
)
SELECT address, finding, votes, support, gap_m, lat, lng FROM judged
