SELECT state, district, data_year, total_sales, ev_sales, ev_share_pct,
       CAST(CASE data_year WHEN 2021 THEN 2 WHEN 2022 THEN 4 WHEN 2023 THEN 6 WHEN 2024 THEN 8
                           WHEN 2025 THEN 10 WHEN 2026 THEN 10 END AS DOUBLE) AS threshold_pct,
       CASE WHEN ev_share_pct >= threshold_pct THEN 1 ELSE 0 END AS is_high_adoption_zone
FROM {{registration_shares}}
