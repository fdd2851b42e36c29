WITH sites AS (
    SELECT state, district_v1, lat, lon, count(*) AS n_chargers
    FROM {{located_chargers}}
    WHERE state != '' AND district_v1 != ''
    GROUP BY ALL
), districts AS (
    SELECT state, district_v1, floor(lat) + 0.5 AS district_lat, floor(lon) + 0.5 AS district_lon
    FROM sites
    GROUP BY state, district_v1, district_lat, district_lon
    QUALIFY row_number() OVER (
        PARTITION BY state, district_v1 ORDER BY count(*) DESC, district_lat DESC, district_lon DESC
    ) = 1
), measured AS (
    SELECT *, list_transform([[lat, lon], [lon, lat]], lambda p: 2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(district_lat - p[1]) / 2), 2)
               + cos(radians(p[1])) * cos(radians(district_lat)) * pow(sin(radians(district_lon - p[2]) / 2), 2)
           )))) AS km
    FROM sites JOIN districts USING (state, district_v1)
)
SELECT * EXCLUDE (km), km[1] AS distance_km, abs(lon) <= 90 AND km[2] <= 250 AS swapped
FROM measured
WHERE km[1] > 250
