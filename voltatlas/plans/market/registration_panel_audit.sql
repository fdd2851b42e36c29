WITH years AS (
    SELECT state, district, data_year, count(*) AS n,
           count(DISTINCT (pure_ev, electric_bov, total_sales)) AS variants
    FROM registrations
    GROUP BY ALL
)
SELECT state, district, min(data_year) AS first_year, max(data_year) AS last_year,
       count(data_year) AS years_present,
       coalesce(last_year - first_year + 1 - years_present, 0) AS years_missing,
       CAST(coalesce(sum(n) FILTER (WHERE data_year IS NOT NULL), 0) - years_present AS BIGINT) AS surplus_rows,
       count(data_year) FILTER (WHERE variants > 1) AS conflicting_years,
       CAST(coalesce(sum(n) FILTER (WHERE data_year IS NULL), 0) AS BIGINT) AS undated_rows
FROM years
GROUP BY state, district
