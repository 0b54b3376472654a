WITH known AS MATERIALIZED (
    SELECT @refined_text(address) AS refined, string_split(refined, ' ')[-1] AS number,
           array_to_string(string_split(refined, ' ')[:-2], ' ') AS road,
           @number(geo_point.y) AS lat, @number(geo_point.x) AS lng
    FROM geocodes WHERE status = 'OK' AND lat IS NOT NULL AND lng IS NOT NULL AND refined <> ''
    QUALIFY row_number() OVER (PARTITION BY refined ORDER BY fetched_at DESC, lng, lat) = 1
), wanted AS MATERIALIZED (
    SELECT ledger_no, @refined_text(rdnwhladdr) AS refined, string_split(refined, ' ')[-1] AS number,
           array_to_string(string_split(refined, ' ')[:-2], ' ') AS road
    FROM permits
), near AS (
    -- One edit apart: equal up to some place, and again once either or both skip a character.
    SELECT a.refined, count(*) AS candidates, any_value(k.refined) AS guess
    FROM (SELECT DISTINCT refined, number, road FROM wanted ANTI JOIN known USING (road)) a
    JOIN known k USING (number)
    WHERE list_bool_or([
        left(a.road, i) = left(k.road, i) AND (
            substr(a.road, i + 2) IN (substr(k.road, i + 1), substr(k.road, i + 2))
            OR substr(a.road, i + 1) = substr(k.road, i + 2))
        FOR i IN range(length(a.road) + 1)])
    GROUP BY ALL
)
SELECT ledger_no,
       CASE WHEN e.lat IS NOT NULL THEN 'exact' WHEN k.lat IS NOT NULL THEN 'refined'
            WHEN near.candidates = 1 THEN 'corrected' WHEN near.candidates > 1 THEN 'ambiguous'
            ELSE 'unmatched' END AS outcome,
       if(outcome IN ('corrected', 'ambiguous'), near.candidates, 0) AS candidates,
       if(outcome IN ('exact', 'refined'), wanted.refined, g.refined) AS matched_address,
       coalesce(e.lat, k.lat, g.lat) AS lat, coalesce(e.lng, k.lng, g.lng) AS lng
FROM wanted JOIN @address_geocoding e USING (ledger_no)
LEFT JOIN known k ON k.refined = wanted.refined
LEFT JOIN near ON near.refined = wanted.refined
LEFT JOIN known g ON g.refined = if(near.candidates = 1, guess, NULL)
