SELECT state,
       CASE WHEN regexp_matches(lower(govt_private), '^ *gov') THEN 'government'
            WHEN regexp_matches(lower(govt_private), '^ *(private|pvt)') THEN 'private'
            ELSE 'unknown' END AS ownership,
       trim(lower(chargers_type), ' ') AS charger_type,
       count(*) AS n_chargers,
       CAST(sum(total_connector) AS BIGINT) AS charging_points,
       CAST(coalesce(sum(charger_rating) FILTER (WHERE charger_rating > 0), 0) AS BIGINT) AS installed_kw,
       count(*) FILTER (WHERE charger_rating <= 0) AS unrated_chargers
FROM stations
GROUP BY ALL
