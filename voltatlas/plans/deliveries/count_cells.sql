-- One row per loadable registration row and position 3 to 39, with the number that the cell holds.
WITH positions AS (
    SELECT *, unnest(range(3, 40)) AS cell_no
    FROM registration_rows JOIN registration_sheets USING (sheet_id)
    WHERE len(header_cells) >= 39 AND (cells[1] IS NOT NULL OR cells[2] IS NOT NULL)
)
SELECT sheet_id, row_no, CAST(cell_no AS INTEGER) AS cell_no,
       header_cells[cell_no] AS header_name,
       cells[cell_no] AS raw_text,
       TRY_CAST(regexp_extract(replace(raw_text, ',', ''),
                               '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1) AS DOUBLE) AS number,
       TRY_CAST(trunc(number) AS INTEGER) AS whole
FROM positions
