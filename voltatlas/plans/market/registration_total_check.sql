WITH counted AS (
    SELECT state, district, data_year, source_file, total_sales, pure_ev, electric_bov,
           list_value(*COLUMNS(* EXCLUDE (sl_no, district, total_sales, state, source_file, data_year))) AS counts
    FROM registrations
)
SELECT state, district, data_year, source_file, total_sales,
       CAST(coalesce(list_sum(counts), 0) AS BIGINT) AS class_sum,
       total_sales - class_sum AS difference,
       CASE WHEN total_sales IS NULL THEN 'no_total'
            WHEN total_sales < 0 OR list_min(counts) < 0 THEN 'negative_count'
            WHEN list_sum([pure_ev, electric_bov]) > total_sales THEN 'ev_above_total'
            WHEN difference != 0 THEN 'sum_differs' END AS problem
FROM counted
WHERE problem IS NOT NULL
