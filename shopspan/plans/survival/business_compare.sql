WITH typed AS (FROM @labelled_stores WHERE business_type IS NOT NULL
), shops AS (
    SELECT *, {cell_x: cell_x, cell_y: cell_y, business_type: business_type} AS stratum FROM @placed(typed)
)
SELECT stratum.cell_x, stratum.cell_y, stratum.business_type, sum(exits)::BIGINT AS store_count,
       sum(closures)::BIGINT AS closures, sum(duration * exits) / sum(exits) AS mean_months,
       coalesce(arg_max(survival, duration) FILTER (duration <= 36), 1) AS survival_3y
FROM @life_table(shops) GROUP BY ALL
