-- Every stored row with its EV sales and its unrounded EV share.
SELECT state, district, data_year, source_file, total_sales,
       CAST(pure_ev AS BIGINT) + electric_bov AS ev_sales,
       CASE WHEN total_sales > 0 THEN CAST(ev_sales AS DOUBLE) / total_sales * 100 ELSE 0 END AS ev_share_pct
FROM registrations
