-- The one row that stands for each named district.
SELECT * FROM {{finite_predictions}}
WHERE state IS NOT NULL AND district IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, district
    ORDER BY total_operational_charging_points DESC NULLS LAST, charger_to_market_ratio DESC NULLS LAST,
             predicted_ev_share_pct DESC NULLS LAST, total_sales DESC NULLS LAST
) = 1
