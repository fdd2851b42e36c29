WITH offices AS (
    SELECT state, district, max(ev_sales) AS demand FROM {{registration_shares}} WHERE data_year = 2026 GROUP BY ALL
), districts AS (
    SELECT state_key, district_key, sum(demand) AS demand
    FROM offices JOIN {{district_best_match}} USING (state, district)
    GROUP BY ALL
), cities AS (
    SELECT state_key, district_key, city_village AS city, CAST(sum(total_connector) AS BIGINT) AS city_points,
           sum(sum(total_connector)) OVER (PARTITION BY state_key, district_key) AS points
    FROM {{cleaned_stations}}
    GROUP BY state_key, district_key, city_village
)
SELECT state_key, district_key, city, city_points, CAST(coalesce(demand, 0) AS BIGINT) AS district_ev_sales,
       CASE WHEN points > 0 THEN CAST(district_ev_sales AS DOUBLE) * city_points / points
            ELSE 0 END AS allocated_ev_sales
FROM cities LEFT JOIN districts USING (state_key, district_key)
