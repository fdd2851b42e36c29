SELECT 'silver_registrations' AS table_name,
       count(*) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE registrations)) AS column_count,
       CAST(coalesce(sum(total_sales), 0) AS BIGINT) AS control_sum
FROM registrations
UNION ALL
SELECT 'silver_stations', count(*), 13, CAST(coalesce(sum(total_connector), 0) AS BIGINT)
FROM stations
UNION ALL
SELECT 'silver_station_totals', count(*), 5, CAST(coalesce(sum(sum_total_conn), 0) AS BIGINT)
FROM {{silver_station_city_totals}}
