WITH years AS (
    SELECT state, district, data_year, total_sales, ev_sales
    FROM {{registration_shares}}
    WHERE district IS NOT NULL AND data_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY state, district, data_year ORDER BY total_sales DESC NULLS LAST, ev_sales DESC NULLS LAST
    ) = 1
)
SELECT y.*, p.total_sales AS prev_total_sales, p.ev_sales AS prev_ev_sales,
       CASE WHEN p.total_sales > 0 THEN (CAST(y.total_sales AS DOUBLE) - p.total_sales) / p.total_sales * 100
            ELSE 0 END AS total_sales_yoy_growth_pct,
       CASE WHEN p.ev_sales > 0 THEN (CAST(y.ev_sales AS DOUBLE) - p.ev_sales) / p.ev_sales * 100
            ELSE 0 END AS ev_sales_yoy_growth_pct
FROM years y
LEFT JOIN years p ON p.state = y.state AND p.district = y.district AND p.data_year = y.data_year - 1
