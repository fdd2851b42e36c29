-- The stored chargers that still have a state and a district once both names are cleaned.
SELECT s.name_key AS state_key, d.name_key AS district_key, city_village, total_connector
FROM stations JOIN {{match_keys}} s ON s.name = state JOIN {{match_keys}} d ON d.name = district_v1
WHERE s.name_key != '' AND d.name_key != ''
