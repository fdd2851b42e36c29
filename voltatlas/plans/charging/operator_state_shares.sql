WITH totals AS (
    SELECT state, operators, count(*) AS n_chargers, count(DISTINCT district_v1) AS n_districts,
           CAST(sum(total_connector) AS BIGINT) AS charging_points
    FROM stations
    GROUP BY ALL
)
SELECT *,
       CASE WHEN sum(charging_points) OVER in_state > 0
            THEN CAST(charging_points AS DOUBLE) / sum(charging_points) OVER in_state * 100
            ELSE 0 END AS share_pct,
       CAST(rank() OVER (PARTITION BY state ORDER BY charging_points DESC) AS INTEGER) AS rank_no
FROM totals
WINDOW in_state AS (PARTITION BY state)
