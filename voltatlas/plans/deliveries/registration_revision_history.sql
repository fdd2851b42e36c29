WITH exports AS (
    SELECT * FROM {{registration_rows_clean}} JOIN registration_sheets USING (sheet_id)
    WHERE state IS NOT NULL AND district IS NOT NULL AND data_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY state, district, data_year, exported_at ORDER BY sheet_id DESC, row_no DESC
    ) = 1
), changes AS (
    SELECT * FROM exports
    WINDOW in_time AS (PARTITION BY state, district, data_year ORDER BY exported_at)
    QUALIFY row_number() OVER in_time = 1
        OR pure_ev IS DISTINCT FROM lag(pure_ev) OVER in_time
        OR electric_bov IS DISTINCT FROM lag(electric_bov) OVER in_time
        OR total_sales IS DISTINCT FROM lag(total_sales) OVER in_time
)
SELECT state, district, data_year, CAST(row_number() OVER in_time AS INTEGER) AS version_no,
       pure_ev, electric_bov, total_sales,
       exported_at AS valid_from, lead(exported_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY state, district, data_year ORDER BY exported_at)
