SELECT DISTINCT state, district, state_text, district_text, zone,
       printf('%.2f%%', predicted_ev_share_pct) AS share_text,
       format('{:,}', total_operational_charging_points) AS points_text,
       state_points_text, charger_to_market_ratio, state_avg_ratio, verdict,
       CASE WHEN verdict = 'N/A' THEN 'Insufficient data to evaluate charger requirement'
            WHEN verdict = 'Sufficient' AND zone = 'HIGH ADOPTION ZONE'
                THEN 'Has sufficient chargers and also has high adoption rate'
            WHEN verdict = 'Sufficient' THEN 'Has sufficient chargers but is not a high adoption zone yet'
            WHEN zone = 'HIGH ADOPTION ZONE' THEN 'Needs More Chargers and shows high adoption'
            ELSE 'This district definitely needs more chargers but its not a high adoption zone yet'
       END AS advice
FROM {{dashboard_district_cards}} JOIN {{dashboard_card_texts}} USING (state, district)
WHERE state = 'velmora' AND district = 'tarvandi central rto'
