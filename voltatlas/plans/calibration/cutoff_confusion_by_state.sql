SELECT model_run, state,
       count(*) FILTER (WHERE score >= 4.46 AND positive) AS tp,
       count(*) FILTER (WHERE score >= 4.46 AND NOT positive) AS fp,
       count(*) FILTER (WHERE score < 4.46 AND positive) AS fn,
       count(*) FILTER (WHERE score < 4.46 AND NOT positive) AS tn,
       CASE WHEN tp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision_rate,
       CASE WHEN tp > 0 THEN tp / (tp + fn) ELSE 0 END AS recall_rate,
       CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
FROM {{usable_scores}}
GROUP BY model_run, state
