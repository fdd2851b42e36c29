SELECT state_option, CAST(row_number() OVER (ORDER BY state_option) AS INTEGER) AS option_no
FROM (SELECT DISTINCT upper(state) AS state_option FROM scored_districts WHERE state IS NOT NULL)
