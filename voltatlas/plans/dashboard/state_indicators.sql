SELECT state, count(*) AS row_count, avg(charger_to_market_ratio) AS state_avg_ratio,
       CAST(sum(total_operational_charging_points) AS BIGINT) AS state_points
FROM {{finite_predictions}}
WHERE state IS NOT NULL
GROUP BY state
