WITH chargers AS {{located_chargers}}, places AS (
    SELECT lat, lon, state, district_v1
    FROM chargers
    WHERE state IS NOT NULL AND district_v1 IS NOT NULL
    GROUP BY lat, lon, state, district_v1
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY count(*) DESC, state, district_v1) = 1
)
SELECT lat, lon, places.state, places.district_v1, count(*) AS n_chargers,
       count(DISTINCT operators) AS n_operators,
       CAST(sum(total_connector) AS BIGINT) AS charging_points,
       max(charger_rating) AS max_charger_kw
FROM chargers LEFT JOIN places USING (lat, lon)
GROUP BY ALL
