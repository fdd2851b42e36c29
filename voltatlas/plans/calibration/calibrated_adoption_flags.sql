WITH curve AS (
    SELECT model_run, score,
           2 * count(*) FILTER (WHERE positive) OVER flagged
               / (count(*) OVER flagged + count(*) FILTER (WHERE positive) OVER (PARTITION BY model_run)) AS f1
    FROM {{usable_scores}}
    WHERE data_year < 2025
    WINDOW flagged AS (PARTITION BY model_run ORDER BY score DESC)
), best AS (
    SELECT * FROM curve QUALIFY row_number() OVER (PARTITION BY model_run ORDER BY f1 DESC, score) = 1
)
SELECT model_run, state, district, predicted_ev_share_pct, coalesce(score, 4.46) AS cutoff,
       CASE WHEN isfinite(predicted_ev_share_pct) AND predicted_ev_share_pct >= cutoff THEN 1
            ELSE 0 END AS predicted_high_adoption
FROM holdout_scores LEFT JOIN best USING (model_run)
WHERE data_year = 2025
