SELECT CASE WHEN state IS NULL AND data_year IS NULL THEN 'all'
            WHEN state IS NULL THEN 'year'
            WHEN data_year IS NULL THEN 'state'
            ELSE 'state_year' END AS grain,
       state, data_year, count(*) AS row_count,
       CAST(sum(s.total_sales) AS BIGINT) AS total_sales,
       CAST(sum(s.ev_sales) AS BIGINT) AS ev_sales,
       CAST(sum(s.ev_sales) AS DOUBLE) / sum(s.total_sales) * 100 AS ev_share_pct,
       avg(s.ev_share_pct) AS mean_share_pct
FROM {{registration_shares}} s
WHERE s.total_sales > 0 AND data_year IS NOT NULL AND s.ev_sales IS NOT NULL
GROUP BY CUBE (state, data_year)
HAVING count(*) > 0
