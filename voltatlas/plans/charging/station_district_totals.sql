SELECT state, district_v1, count(DISTINCT [city_village]) AS n_cities,
       count(*) AS total_charging_stations_built_district_level,
       CAST(sum(total_connector) AS BIGINT) AS sum_total_conn_d_level
FROM stations
GROUP BY ALL
