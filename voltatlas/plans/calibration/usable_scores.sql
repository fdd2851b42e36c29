-- The held-out rows whose predicted and observed shares are both finite.
SELECT model_run, state, data_year, predicted_ev_share_pct AS score, observed_ev_share_pct AS observed,
       observed_ev_share_pct >= 10 AS positive
FROM holdout_scores
WHERE isfinite(predicted_ev_share_pct) AND isfinite(observed_ev_share_pct)
