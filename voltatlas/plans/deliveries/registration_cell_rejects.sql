SELECT sheet_id, row_no, cell_no, header_name, raw_text,
       CASE WHEN raw_text IS NULL OR regexp_full_match(raw_text, '[ \t-\r,]*') THEN 'missing'
            WHEN number IS NULL THEN 'unreadable'
            WHEN whole IS NULL THEN 'overflow'
            WHEN number < 0 THEN 'negative'
            WHEN number != whole THEN 'fraction' END AS reason,
       CASE WHEN cell_no = 39 THEN whole ELSE coalesce(whole, 0) END AS loaded_value
FROM {{count_cells}}
WHERE reason IS NOT NULL
