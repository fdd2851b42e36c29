WITH name_keys AS {{match_keys}}, states AS (
    SELECT DISTINCT state, name_key FROM registrations JOIN name_keys ON name = state WHERE data_year = 2026
), spellings AS (
    SELECT state, count(*) AS n_chargers, CAST(sum(total_connector) AS BIGINT) AS charging_points
    FROM stations
    GROUP BY state
)
SELECT spellings.*, states.state AS suggested_state
FROM spellings
LEFT JOIN name_keys ON name = spellings.state
LEFT JOIN states ON states.name_key != '' AND contains(name_keys.name_key, states.name_key)
WHERE NOT EXISTS (SELECT 1 FROM states known WHERE contains(known.state, spellings.state))
QUALIFY row_number() OVER (PARTITION BY spellings.state ORDER BY length(states.name_key) DESC, states.state) = 1
