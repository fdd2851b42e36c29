SELECT model_run, count(*) AS rows_used, avg(abs(score - observed)) AS mae,
       sqrt(avg(pow(score - observed, 2))) AS rmse, avg(score - observed) AS bias,
       CASE WHEN count(DISTINCT observed) > 1
            THEN 1 - sum(pow(score - observed, 2)) / sum(pow(observed - mean_observed, 2)) END AS r2
FROM (SELECT *, avg(observed) OVER (PARTITION BY model_run) AS mean_observed FROM {{usable_scores}})
GROUP BY model_run
