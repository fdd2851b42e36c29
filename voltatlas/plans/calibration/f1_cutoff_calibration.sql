SELECT model_run, cutoff, tp, fp, fn, f1
FROM {{cutoff_curve}}
QUALIFY row_number() OVER (PARTITION BY model_run ORDER BY f1 DESC, cutoff) = 1
