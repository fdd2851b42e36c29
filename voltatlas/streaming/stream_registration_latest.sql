SELECT state, district, data_year, pure_ev, electric_bov, total_sales, sheet_id, exported_at
FROM {{registration_rows_clean}} JOIN registration_sheets USING (sheet_id)
WHERE state IS NOT NULL AND district IS NOT NULL AND data_year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, district, data_year ORDER BY exported_at DESC, sheet_id DESC, row_no DESC
) = 1
