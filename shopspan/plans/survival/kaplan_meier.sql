WITH shops AS (SELECT *, business_type AS stratum FROM @labelled_stores)
SELECT stratum AS business_type, duration_days, at_risk, closures, exits - closures AS censored, survival
FROM @life_table(shops)
