-- Percentages are rounded as they are printed, hence the way through text.
WITH named AS (
    SELECT *, concat_ws('_', lower(state), lower(district)) AS unique_district,
           row_number() OVER (
               ORDER BY data_year, source_file, total_sales NULLS FIRST, ev_sales NULLS FIRST,
                        state, district NULLS FIRST
           ) AS place
    FROM {{registration_shares}}
    WHERE data_year IS NOT NULL
), compared AS (
    SELECT *,
           CAST(lag(total_sales) OVER office AS DOUBLE) AS prev_total,
           CAST(lag(ev_sales) OVER office AS DOUBLE) AS prev_ev,
           avg(ev_share_pct) FILTER (WHERE data_year <= 2025) OVER (PARTITION BY state) AS state_ev_avg_pct,
           avg(ev_share_pct) OVER (
               PARTITION BY unique_district ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS prior_mean
    FROM named
    WINDOW office AS (PARTITION BY state, district ORDER BY place)
), rounded AS (
    SELECT *, list_transform(
               [CASE WHEN prev_total > 0 THEN (total_sales - prev_total) / prev_total * 100 ELSE 0 END,
                CASE WHEN prev_ev > 0 THEN (ev_sales - prev_ev) / prev_ev * 100 ELSE 0 END,
                ev_share_pct],
               lambda pct: CAST(round(CAST(CAST(pct AS VARCHAR) AS DECIMAL(38, 22)), 2) AS DOUBLE)
           ) AS pcts
    FROM compared
)
SELECT data_year, state, district, total_sales, ev_sales,
       pcts[1] AS total_sales_yoy_growth_pct,
       pcts[2] AS ev_sales_yoy_growth_pct,
       pcts[3] AS ev_share_pct,
       coalesce(prior_mean, state_ev_avg_pct) AS district_encoded,
       state_ev_avg_pct, unique_district
FROM rounded
