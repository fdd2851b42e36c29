"""Fits a logistic curve to each row's short series of counts, vectorized over Arrow batches."""

import sys
import warnings

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_STEPS = 200
_TOLERANCE = 1e-11


def fit_logistic_curve(successes: Column, trials: Column) -> Column:
    """Fit the maximum-likelihood ``intercept`` and ``slope`` of the log odds over periods 0, 1, 2 ...

    Both columns are arrays of the same fixed length, with 0 trials for unobserved periods. Each series
    needs at least two periods with both successes and failures, which guarantees a finite, unique maximum.
    """
    return F.arrow_udf(_fit_batch, "struct<intercept: double, slope: double>")(
        successes, trials
    )


def _fit_batch(successes: pa.Array, trials: pa.Array) -> pa.Array:
    n_successes, n_trials = (
        counts.flatten().to_numpy().reshape(len(counts), -1)
        for counts in (successes, trials)
    )
    n_failures = n_trials - n_successes
    periods = np.arange(n_trials.shape[1])
    intercept = np.log(n_successes.sum(1) / n_failures.sum(1))
    slope = np.zeros_like(intercept)
    for _ in range(_MAX_STEPS):
        log_odds = intercept[:, None] + slope[:, None] * periods
        p_success = 1 / (1 + np.exp(-log_odds))
        p_failure = 1 / (1 + np.exp(log_odds))
        residual = n_successes * p_failure - n_failures * p_success
        weight = n_trials * p_success * p_failure
        # Centring on the weighted mean period decouples the two Newton equations.
        centre = (weight * periods).sum(1) / weight.sum(1)
        offset = periods - centre[:, None]
        slope_step = (residual * offset).sum(1) / (weight * offset**2).sum(1)
        level_step = residual.sum(1) / weight.sum(1)
        # Damping the step so its largest log-odds change is log1p(step_norm) always increases the likelihood.
        step_norm = np.abs(level_step[:, None] + slope_step[:, None] * offset).max(
            1, where=n_trials > 0, initial=1e-300
        )
        damping = np.log1p(step_norm) / step_norm
        intercept += damping * (level_step - slope_step * centre)
        slope += damping * slope_step
        if step_norm.max() < _TOLERANCE:
            break
    else:
        warnings.warn(
            f"{(step_norm >= _TOLERANCE).sum()} curves didn't converge in {_MAX_STEPS} steps.",
            stacklevel=1,
        )
    return pa.StructArray.from_arrays([intercept, slope], ["intercept", "slope"])
