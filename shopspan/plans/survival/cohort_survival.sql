WITH shops AS (
    SELECT *, {open_year: year(open_date)::INT, business_type: business_type} AS stratum
    FROM @labelled_stores
), cohorts AS (
    SELECT stratum, sum(exits)::BIGINT AS store_count, sum(closures)::BIGINT AS closures,
           coalesce(arg_max(survival, duration) FILTER (duration <= 12), 1) AS at_12,
           coalesce(arg_max(survival, duration) FILTER (duration <= 36), 1) AS at_36,
           max(duration) AS longest, min(duration) FILTER (survival <= 0.5 + 1e-9) AS median_months
    FROM @life_table(shops) GROUP BY stratum
)
SELECT stratum.*, store_count, closures, if(at_12 > 0 AND longest < 12, NULL, at_12) AS survival_1y,
       if(at_36 > 0 AND longest < 36, NULL, at_36) AS survival_3y, median_months
FROM cohorts
