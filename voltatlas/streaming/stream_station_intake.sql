SELECT DISTINCT row_id, source_file, exported_at,
       CASE WHEN row_id IN (SELECT row_id FROM {{station_rows_validate}}) THEN 'quarantine'
            ELSE 'accepted' END AS destination
FROM station_rows
