SELECT state, district, upper(state) AS state_text,
       array_to_string(
           list_transform(letters, lambda letter, i: CASE
               WHEN i > 1 AND regexp_matches(letters[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]') THEN lower(letter)
               ELSE letter END),
           '') AS district_text,
       printf('%.2f%%', predicted_ev_share_pct) AS share_text,
       format('{:,}', total_operational_charging_points) AS points_text,
       format('{:,}', state_points) AS state_points_text
FROM (SELECT *, regexp_extract_all(upper(district), '(?s).') AS letters FROM {{finite_predictions}})
LEFT JOIN {{state_indicators}} USING (state)
