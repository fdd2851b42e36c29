SELECT state, district, predicted_ev_share_pct,
       CASE WHEN predicted_ev_share_pct >= 4.46 THEN 1 ELSE 0 END AS predicted_high_adoption,
       total_operational_charging_points, charger_to_market_ratio
FROM {{district_rows}}
WHERE state = 'velmora' AND district = 'tarvandi central rto'
