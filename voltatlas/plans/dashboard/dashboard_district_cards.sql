SELECT state, district, predicted_ev_share_pct, total_operational_charging_points, charger_to_market_ratio,
       CASE WHEN predicted_ev_share_pct >= 4.46 THEN 'HIGH ADOPTION ZONE' ELSE 'NORMAL GROWTH ZONE' END AS zone,
       state_avg_ratio, state_points,
       CASE WHEN charger_to_market_ratio IS NULL THEN 'N/A'
            WHEN charger_to_market_ratio = 0 AND state_avg_ratio = 0 THEN 'N/A'
            WHEN state_avg_ratio - charger_to_market_ratio > 1e-12 THEN 'Below State Average'
            ELSE 'Sufficient' END AS verdict
FROM {{district_rows}} JOIN {{state_indicators}} USING (state)
