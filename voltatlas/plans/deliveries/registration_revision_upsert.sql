WITH winners AS (
    SELECT newest.*, tags.source_file
    FROM {{stream_registration_latest}} newest JOIN {{sheet_path_tags}} tags USING (sheet_id)
)
SELECT state, district, data_year, pure_ev, electric_bov, total_sales, source_file, 'kept' AS outcome
FROM registrations ANTI JOIN winners USING (state, district, data_year)
UNION ALL
SELECT state, district, data_year, pure_ev, electric_bov, total_sales, source_file, 'updated'
FROM winners SEMI JOIN registrations USING (state, district, data_year)
UNION ALL
SELECT state, district, data_year, pure_ev, electric_bov, total_sales, source_file, 'inserted'
FROM winners ANTI JOIN registrations USING (state, district, data_year)
