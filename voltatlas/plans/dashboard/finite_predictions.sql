-- The predictions table with NaN and infinities as null.
SELECT * REPLACE (
    CASE WHEN isfinite(predicted_ev_share_pct) THEN predicted_ev_share_pct END AS predicted_ev_share_pct,
    CASE WHEN isfinite(charger_to_market_ratio) THEN charger_to_market_ratio END AS charger_to_market_ratio
)
FROM scored_districts
