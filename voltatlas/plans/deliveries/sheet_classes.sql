-- One row per sheet and class position that its header reaches.
SELECT sheet_id, CAST(cell_no AS INTEGER) AS cell_no, nullif(upper(header_cells[cell_no]), '') AS class_name
FROM (SELECT *, unnest(range(3, least(len(header_cells), 38) + 1)) AS cell_no FROM registration_sheets)
