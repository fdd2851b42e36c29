WITH gaps AS (
    SELECT state, district, predicted_ev_share_pct, charger_to_market_ratio, state_avg_ratio,
           CAST(ceil(round((state_avg_ratio - charger_to_market_ratio) * total_sales, 6)) AS BIGINT) AS points_needed
    FROM {{district_rows}} JOIN {{state_indicators}} USING (state)
    WHERE predicted_ev_share_pct >= 4.46 AND total_sales > 0 AND state_avg_ratio - charger_to_market_ratio > 1e-12
)
SELECT *, row_number() OVER (ORDER BY points_needed DESC, state, district) AS national_rank,
       row_number() OVER (PARTITION BY state ORDER BY points_needed DESC, district) AS state_rank
FROM gaps
