WITH shares AS {{registration_shares}}
SELECT *, coalesce(district_prior_pct, state_prior_pct) AS district_encoded
FROM (
    SELECT *,
           (SELECT avg(ev_share_pct) FROM shares s
            WHERE s.state = k.state AND s.district IS NOT DISTINCT FROM k.district
              AND s.data_year < k.data_year) AS district_prior_pct,
           (SELECT avg(ev_share_pct) FROM shares s
            WHERE s.state = k.state AND s.data_year < k.data_year) AS state_prior_pct
    FROM (SELECT DISTINCT state, district, data_year FROM shares WHERE data_year IS NOT NULL) k
)
