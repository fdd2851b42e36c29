SELECT state, district, name_key AS district_key,
       concat_ws('_', lower(state), lower(district)) AS unique_district,
       count(*) OVER (PARTITION BY state, name_key) AS names_with_key
FROM (SELECT DISTINCT state, district FROM registrations)
LEFT JOIN {{match_keys}} ON name = district
