SELECT *, family != 'other' AND ends_with(file_name, '.xlsx') AS selected
FROM (
    SELECT file_path,
           array_to_string(string_split(file_path, '/')[:-2], '/') AS folder,
           string_split(file_path, '/')[-1] AS file_name,
           CAST(octet_length(file_bytes) AS BIGINT) AS size_bytes,
           modified_at,
           CASE WHEN starts_with(file_path, 'States/') THEN 'registrations'
                WHEN starts_with(file_path, 'Charging_stations/') THEN 'stations'
                ELSE 'other' END AS family
    FROM landing_files
)
