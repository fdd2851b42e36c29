WITH counts AS (
    SELECT sheet_id, row_no,
           arg_min(coalesce(whole, 0), cell_no)
               FILTER (WHERE cell_no < 39 AND upper(header_name) = 'PURE EV') AS pure_ev,
           arg_min(coalesce(whole, 0), cell_no)
               FILTER (WHERE cell_no < 39 AND upper(header_name) = 'ELECTRIC(BOV)') AS electric_bov,
           CAST(sum(coalesce(whole, 0)) FILTER (WHERE cell_no < 39) AS BIGINT) AS class_sum,
           max(whole) FILTER (WHERE cell_no = 39) AS total_sales
    FROM {{count_cells}}
    GROUP BY ALL
)
SELECT sheet_id, row_no, cells[1] AS sl_no, trim(lower(cells[2]), ' ') AS district,
       pure_ev, electric_bov, class_sum, total_sales, state, source_file, data_year
FROM counts JOIN registration_rows USING (sheet_id, row_no) JOIN {{sheet_path_tags}} USING (sheet_id)
