WITH named AS (
    SELECT sheet_id, lower(string_split(file_path, '/')[-2]) AS state,
           string_split(file_path, '/')[-1] AS source_file
    FROM registration_sheets
), years AS (
    SELECT *,
           '20' || right(list_filter(['2022', '2023', '2024', '2025', '2026', '21', '22', '23', '24', '25', '26'],
                                     lambda spelling: contains(source_file, spelling))[1], 2) AS loose,
           list_filter(regexp_extract_all(source_file, '\d+'), lambda run: run LIKE '20__')[1] AS exact
    FROM named
)
SELECT sheet_id, state, source_file, coalesce(loose, 'Unknown') AS year_tag,
       CAST(loose AS INTEGER) AS data_year, CAST(exact AS INTEGER) AS strict_year,
       coalesce(loose != exact, false) AS years_disagree
FROM years
