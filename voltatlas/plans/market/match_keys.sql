-- The match key of every state and district name in the store.
SELECT name,
       lower(regexp_replace(
           array_to_string(
               list_filter(regexp_extract_all(name, '[\pL\p{Nd}_]+|[^\pL\p{Nd}_]+'),
                           lambda word: lower(word) NOT IN ('rto', 'uo', 'rta')),
               ''),
           '[ \t-\r,.]', '', 'g')) AS name_key
FROM (
    SELECT unnest([state, district]) AS name FROM registrations
    UNION
    SELECT unnest([state, district_v1]) FROM stations
)
WHERE name IS NOT NULL
