SELECT state, district, zone, verdict,
       CASE WHEN verdict = 'N/A' THEN 'N/A'
            ELSE CASE WHEN verdict = 'Sufficient' THEN 'sufficient' ELSE 'needs more' END
                 || CASE WHEN zone = 'HIGH ADOPTION ZONE' THEN ', high adoption' ELSE ', not high yet' END
       END AS advice
FROM {{dashboard_district_cards}}
