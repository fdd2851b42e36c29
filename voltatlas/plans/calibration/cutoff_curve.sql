WITH counts AS (
    SELECT DISTINCT model_run, score AS cutoff,
           count(*) FILTER (WHERE positive) OVER flagged AS tp,
           count(*) FILTER (WHERE NOT positive) OVER flagged AS fp,
           count(*) FILTER (WHERE positive) OVER (PARTITION BY model_run) - tp AS fn
    FROM {{usable_scores}}
    WINDOW flagged AS (PARTITION BY model_run ORDER BY score DESC)
)
SELECT *, tp / (tp + fp) AS precision_rate,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall_rate,
       2 * tp / (2 * tp + fp + fn) AS f1
FROM counts
