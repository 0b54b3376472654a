WITH labelled AS (FROM @labelled_stores
), shops AS MATERIALIZED (FROM @placed(labelled)
), past AS (
    SELECT cell_x, cell_y, sum(duration_days) AS days, sum(event) AS events
    FROM shops WHERE year(open_date) < 2015 GROUP BY ALL
), later AS MATERIALIZED (
    SELECT duration_days, event,
           coalesce(days // (events + 1), (SELECT sum(days) // (sum(events) + 1) FROM past), 0)::BIGINT
               AS predicted
    FROM shops LEFT JOIN past USING (cell_x, cell_y) WHERE year(open_date) >= 2015
), pairs AS (
    SELECT count(*) AS usable_pairs, count(*) FILTER (a.predicted < b.predicted) AS concordant_pairs,
           count(*) FILTER (a.predicted = b.predicted) AS tied_pairs
    FROM later a JOIN later b ON a.duration_days <= b.duration_days
    WHERE a.event = 1 AND (a.duration_days < b.duration_days OR b.event = 0)
)
SELECT (SELECT count(*) FROM later) AS test_rows, *,
       (concordant_pairs + tied_pairs / 2) / nullif(usable_pairs, 0) AS c_index
FROM pairs
