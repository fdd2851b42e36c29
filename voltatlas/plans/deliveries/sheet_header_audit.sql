SELECT sheet_id,
       CAST(len(header_cells) AS INTEGER) AS n_columns,
       n_columns >= 39 AS wide_enough,
       min(cell_no) FILTER (WHERE class_name = 'PURE EV') AS pure_ev_position,
       min(cell_no) FILTER (WHERE class_name = 'ELECTRIC(BOV)') AS electric_bov_position,
       CAST(count(cell_no) - count(class_name) AS INTEGER) AS blank_classes,
       CAST(count(class_name) - count(DISTINCT class_name) AS INTEGER) AS repeated_classes,
       wide_enough AND pure_ev_position IS NOT NULL AND electric_bov_position IS NOT NULL
           AND blank_classes = 0 AND repeated_classes = 0 AS ready
FROM registration_sheets LEFT JOIN {{sheet_classes}} USING (sheet_id)
GROUP BY sheet_id, header_cells
