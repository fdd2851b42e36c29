SELECT 'gold_market_training' AS table_name, count(*) AS row_count, 11 AS column_count,
       CAST(coalesce(sum(ev_sales), 0) AS BIGINT) AS control_sum
FROM {{gold_market_training}}
UNION ALL
SELECT 'gold_market_inference', count(*), 14, CAST(coalesce(sum(total_operational_charging_points), 0) AS BIGINT)
FROM {{gold_market_inference}}
UNION ALL
SELECT 'gold_city_allocation', count(*), 5, CAST(coalesce(sum(city_total_charging_points), 0) AS BIGINT)
FROM {{gold_city_allocation}}
