WITH newest AS (
    SELECT * FROM {{delivered_stations}}
    WHERE operators IS NOT NULL AND lat != 0 AND lon != 0
    QUALIFY rank() OVER (PARTITION BY operators, lat, lon ORDER BY exported_at DESC) = 1
), merged AS (
    SELECT *, 'kept' AS outcome FROM stations ANTI JOIN newest USING (operators, lat, lon)
    UNION ALL BY NAME
    SELECT *, 'updated' AS outcome FROM newest SEMI JOIN stations USING (operators, lat, lon)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS outcome FROM newest ANTI JOIN stations USING (operators, lat, lon)
)
SELECT operators, state, district_v1, city_village, lat, lon, chargers_type, total_connector, outcome
FROM merged
