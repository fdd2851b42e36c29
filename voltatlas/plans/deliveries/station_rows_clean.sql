WITH parsed AS (
    SELECT *, list_transform(
               [lat, lon, district_code, charger_rating, conn_rating, total_connector],
               lambda cell: TRY_CAST(
                   regexp_extract(cell, '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1) AS DOUBLE)
           ) AS numbers
    FROM (SELECT DISTINCT * FROM station_rows)
)
SELECT row_id,
       trim(lower(operators), ' ') AS operators,
       govt_private,
       trim(lower(state), ' ') AS state,
       trim(lower(district_v1), ' ') AS district_v1,
       trim(lower(district_v2), ' ') AS district_v2,
       coalesce(TRY_CAST(trunc(numbers[3]) AS INTEGER), 0) AS district_code,
       trim(lower(city_village), ' ') AS city_village,
       CASE WHEN isfinite(numbers[1]) THEN numbers[1] ELSE 0 END AS lat,
       CASE WHEN isfinite(numbers[2]) THEN numbers[2] ELSE 0 END AS lon,
       trim(chargers_type, ' ') AS chargers_type,
       coalesce(TRY_CAST(trunc(numbers[4]) AS INTEGER), 0) AS charger_rating,
       coalesce(TRY_CAST(trunc(numbers[5]) AS INTEGER), 0) AS conn_rating,
       coalesce(TRY_CAST(trunc(numbers[6]) AS INTEGER), 0) AS total_connector
FROM parsed
