WITH years AS (
    SELECT DISTINCT state, district, data_year FROM {{high_adoption_flags}} WHERE is_high_adoption_zone = 1
), runs AS (
    SELECT *, data_year - row_number() OVER (PARTITION BY state, district ORDER BY data_year) AS run FROM years
), measured AS (
    SELECT *, count(*) OVER (PARTITION BY state, district, run) AS run_length FROM runs
)
SELECT state, district, CAST(count(*) AS INTEGER) AS high_years,
       min(data_year) AS first_high_year, max(data_year) AS last_high_year,
       CAST(max(run_length) AS INTEGER) AS longest_streak
FROM measured
GROUP BY ALL
