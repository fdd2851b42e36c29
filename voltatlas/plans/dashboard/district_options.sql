SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY district_option) AS INTEGER) AS option_no
FROM (
    SELECT DISTINCT state, upper(district) AS district_option
    FROM scored_districts
    WHERE state IS NOT NULL AND district IS NOT NULL
)
