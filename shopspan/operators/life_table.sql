-- The Kaplan-Meier table of the labelled relation $1, per value of its column stratum.
WITH per_day AS (
    SELECT stratum, duration_days, duration, count(*) AS exits, sum(event)::BIGINT AS closures,
           (sum(count(*)) OVER (PARTITION BY stratum ORDER BY duration_days DESC))::BIGINT AS at_risk
    FROM $1 GROUP BY stratum, duration_days, duration
)
SELECT *, product(1 - closures / at_risk) OVER (PARTITION BY stratum ORDER BY duration_days) AS survival
FROM per_day
