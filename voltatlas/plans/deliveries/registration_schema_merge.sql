WITH classes AS (
    SELECT sheet_id, class_name, min(cell_no) AS cell_no
    FROM {{sheet_classes}}
    WHERE class_name IS NOT NULL
    GROUP BY ALL
), counts AS {{count_cells}}
SELECT class_name, count(DISTINCT sheet_id) AS n_sheets, count(*) AS rows_with,
       (SELECT count(*) FROM counts WHERE cell_no = 39) - count(*) AS rows_without,
       CAST(sum(coalesce(whole, 0)) AS BIGINT) AS vehicles
FROM classes JOIN counts USING (sheet_id, cell_no)
GROUP BY class_name
