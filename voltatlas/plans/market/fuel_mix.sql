WITH counts AS (
    SELECT * FROM (SELECT * EXCLUDE (sl_no, district, total_sales, source_file) FROM registrations)
    UNPIVOT (n FOR class_name IN (COLUMNS(* EXCLUDE (state, data_year))))
), classes AS (
    SELECT state, data_year, class_name, CAST(sum(n) AS BIGINT) AS vehicles,
           sum(sum(n)) OVER (PARTITION BY state, data_year) AS all_classes
    FROM counts
    WHERE data_year IS NOT NULL
    GROUP BY state, data_year, class_name
), shares AS (
    SELECT * EXCLUDE (all_classes),
           CASE WHEN all_classes > 0 THEN CAST(vehicles AS DOUBLE) / all_classes * 100 ELSE 0 END AS share_pct
    FROM classes
)
SELECT y.*, p.share_pct AS prev_share_pct
FROM shares y
LEFT JOIN shares p ON p.state = y.state AND p.class_name = y.class_name AND p.data_year = y.data_year - 1
