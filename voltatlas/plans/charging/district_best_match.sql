WITH name_keys AS {{match_keys}}, offices AS (
    SELECT DISTINCT state, district, s.name_key AS office_state, d.name_key AS office_key
    FROM registrations JOIN name_keys s ON s.name = state LEFT JOIN name_keys d ON d.name = district
    WHERE data_year = 2026
), districts AS (
    SELECT state_key, district_key, count(*) AS n, sum(total_connector) AS points
    FROM {{cleaned_stations}}
    GROUP BY ALL
)
SELECT state, district, state_key, district_key,
       coalesce(n, 0) AS n_stations, CAST(coalesce(points, 0) AS BIGINT) AS charging_points
FROM offices LEFT JOIN districts ON contains(office_state, state_key) AND contains(office_key, district_key)
QUALIFY row_number() OVER (
    PARTITION BY state, district
    ORDER BY length(district_key) DESC, length(state_key) DESC, district_key, state_key
) = 1
