WITH sent AS (
    SELECT lower(string_split(folder, '/')[-1]) AS state,
           list_filter(['2022', '2023', '2024', '2025', '2026', '21', '22', '23', '24', '25', '26'],
                       lambda spelling: contains(file_name, spelling))[1] AS spelling
    FROM {{bronze_landing_inventory}}
    WHERE selected AND family = 'registrations'
), due AS (
    SELECT folder_name, CAST(unnest(range(2021, 2027)) AS INTEGER) AS data_year FROM expected_states
)
SELECT folder_name, data_year,
       NOT EXISTS (SELECT 1 FROM sent WHERE state = lower(folder_name)) AS state_absent
FROM due
WHERE NOT EXISTS (
    SELECT 1 FROM sent
    WHERE state = lower(folder_name) AND 2000 + CAST(right(spelling, 2) AS INTEGER) = data_year
)
