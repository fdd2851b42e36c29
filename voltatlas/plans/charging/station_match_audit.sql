WITH offices AS (
    SELECT DISTINCT state, district, name_key
    FROM registrations JOIN {{match_keys}} ON name = district
    WHERE data_year = 2026
)
SELECT d.state, d.district_v1, d.sum_total_conn_d_level AS charging_points, count(o.state) AS matched_offices,
       CASE matched_offices WHEN 0 THEN 'unmatched' WHEN 1 THEN 'single' ELSE 'shared' END AS status
FROM {{station_district_totals}} d
LEFT JOIN offices o ON contains(o.state, d.state) AND contains(o.name_key, d.district_v1)
GROUP BY d.state, d.district_v1, d.sum_total_conn_d_level
