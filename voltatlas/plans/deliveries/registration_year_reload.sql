WITH newest AS (
    SELECT sheet_id FROM registration_sheets
    WHERE len(header_cells) >= 39
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY exported_at DESC, sheet_id DESC) = 1
), delivered AS (
    SELECT * FROM {{registration_rows_clean}} JOIN newest USING (sheet_id) WHERE data_year = 2026
), store AS (
    SELECT data_year, state, total_sales, pure_ev, electric_bov FROM delivered
    UNION ALL
    SELECT data_year, state, total_sales, pure_ev, electric_bov FROM registrations
    WHERE data_year IS DISTINCT FROM 2026 OR NOT EXISTS (SELECT 1 FROM delivered)
)
SELECT data_year, state, count(*) AS row_count,
       CAST(sum(total_sales) AS BIGINT) AS total_sales,
       CAST(sum(pure_ev) AS BIGINT) AS pure_ev,
       CAST(sum(electric_bov) AS BIGINT) AS electric_bov
FROM store
GROUP BY ALL
