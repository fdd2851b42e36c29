-- The typed station rows with the file and the times of their delivery.
SELECT *
FROM {{station_rows_clean}}
JOIN (SELECT DISTINCT row_id, source_file, exported_at, received_at FROM station_rows) USING (row_id)
