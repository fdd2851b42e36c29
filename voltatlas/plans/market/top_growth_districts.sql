WITH years AS (
    SELECT * FROM {{registration_shares}}
    WHERE total_sales >= 100 AND ev_sales IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state, district, data_year ORDER BY total_sales DESC, ev_sales DESC) = 1
), gains AS (
    SELECT state, district, a.ev_share_pct AS share_2025_pct, b.ev_share_pct AS share_2026_pct,
           b.ev_share_pct - a.ev_share_pct AS gain_points
    FROM years a JOIN years b USING (state, district)
    WHERE a.data_year = 2025 AND b.data_year = 2026
)
SELECT state,
       CAST(row_number() OVER (PARTITION BY state ORDER BY gain_points DESC, district) AS INTEGER) AS rank_no,
       district, share_2025_pct, share_2026_pct, gain_points
FROM gains
QUALIFY rank_no <= 5
