-- 25 km are less than a quarter of a degree of latitude.
WITH sites AS (
    SELECT DISTINCT lat, lon FROM {{located_chargers}}
), nearest AS (
    SELECT a.lat, a.lon,
           min(2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
           )))) AS nearest_km
    FROM sites a JOIN sites b ON b.lat BETWEEN a.lat - 0.25 AND a.lat + 0.25
    WHERE a.lat != b.lat OR a.lon != b.lon
    GROUP BY ALL
    HAVING nearest_km <= 25
)
SELECT lat, lon, nearest_km, nearest_km IS NULL AS isolated
FROM sites LEFT JOIN nearest USING (lat, lon)
