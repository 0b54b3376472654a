WITH refinement AS MATERIALIZED (FROM @address_refinement), answers AS (
    SELECT @refined_text(address) AS refined, @number(geo_point.y) AS lat, @number(geo_point.x) AS lng
    FROM geocodes WHERE status = 'OK' AND lat IS NOT NULL AND lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY refined ORDER BY fetched_at DESC, lng, lat) = 1
), addresses AS (
    FROM answers WHERE lng BETWEEN 122 AND 135 AND lat BETWEEN 28 AND 41
    UNION ALL BY NAME
    SELECT ledger_no, @refined_text(rdnwhladdr) AS refined
    FROM permits JOIN refinement USING (ledger_no) WHERE outcome = 'unmatched'
), parted AS MATERIALIZED (
    SELECT *, array_to_string(string_split(refined, ' ')[:-2], ' ') AS road,
           try_cast(regexp_extract(refined, ' ([0-9]{1,5})(-[0-9]+)?\z', 1) AS INT) AS house
    FROM addresses WHERE house IS NOT NULL
), known AS (
    SELECT road, house, avg(lat) AS lat, avg(lng) AS lng FROM parted WHERE ledger_no IS NULL GROUP BY ALL
), pairs AS (
    SELECT ledger_no, k.house - a.house AS step,
           {gap: abs(k.house - a.house), house: k.house, lat: k.lat, lng: k.lng} AS other
    FROM parted a JOIN known k USING (road) WHERE ledger_no IS NOT NULL
), around AS (
    SELECT ledger_no, min(other) AS nearest, min(other) FILTER (step < 0 AND step % 2 = 0) AS low,
           min(other) FILTER (step > 0 AND step % 2 = 0) AS high
    FROM pairs GROUP BY ledger_no
), placed AS (
    SELECT *, low.gap / (low.gap + high.gap) AS share,
           CASE WHEN nearest.gap = 0 THEN 'same_plot' WHEN share > 0 THEN 'between' ELSE 'nearest' END AS way
    FROM around
)
SELECT ledger_no, coalesce(way, outcome) AS outcome,
       if(way = 'between', least(low.gap, high.gap), nearest.gap) AS number_gap,
       if(way = 'between', low.lat + share * (high.lat - low.lat), coalesce(nearest.lat, lat)) AS lat,
       if(way = 'between', low.lng + share * (high.lng - low.lng), coalesce(nearest.lng, lng)) AS lng
FROM refinement LEFT JOIN placed USING (ledger_no)
