SELECT state, district_v1, city_village,
       count(*) AS total_charging_stations_built,
       CAST(sum(total_connector) AS BIGINT) AS sum_total_conn
FROM stations
GROUP BY ALL
