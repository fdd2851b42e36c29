SELECT coalesce(avg(total_operational_charging_points), 0) AS avg_chargers,
       count(total_operational_charging_points) AS rows_used
FROM scored_districts
