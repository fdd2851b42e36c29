"""Evaluation reports on holdout predictions with a known observed share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.domain import (
    OFFICE_KEY,
    PUBLISHED_CUTOFF_PCT,
    SNAPSHOT_YEAR,
    TARGET_SHARE_PCT,
)
from voltatlas.functions.adoption import threshold_flag
from voltatlas.functions.numbers import finite_or_null
from voltatlas.operators import cutoffs
from voltatlas.operators.keyed import join_lookup
from voltatlas.operators.sizing import materialize_if_large
from voltatlas.sources.tables import read_table

_RUN_KEY = ("model_run",)


def read_scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read holdout rows with a finite ``score`` and ``observed`` share; ``positive`` means the target was met."""
    holdout = read_table(spark, data_dir, "holdout_scores").withColumnsRenamed(
        {"predicted_ev_share_pct": "score", "observed_ev_share_pct": "observed"}
    )
    is_valid = (
        finite_or_null(F.col("score")).isNotNull()
        & finite_or_null(F.col("observed")).isNotNull()
    )
    return holdout.filter(is_valid).withColumn(
        "positive", F.col("observed") >= TARGET_SHARE_PCT
    )


def cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at every possible cut-off for each model run."""
    counts = cutoffs.count_by_score(read_scored_holdout(spark, data_dir), _RUN_KEY)
    return cutoffs.with_rates(cutoffs.confusion_by_cutoff(counts, _RUN_KEY)).drop("tn")


def f1_cutoff_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cut-off with the best F1 against the business target for each model run."""
    counts = cutoffs.count_by_score(read_scored_holdout(spark, data_dir), _RUN_KEY)
    return cutoffs.best_f1_cutoffs(counts, _RUN_KEY).drop("tn")


def approx_f1_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a cut-off whose F1 is within 0.005 of each run's best, without shuffling or sorting the scores."""
    counts = cutoffs.count_by_band(read_scored_holdout(spark, data_dir), _RUN_KEY)
    return cutoffs.best_f1_cutoffs(counts, _RUN_KEY).selectExpr(
        *_RUN_KEY,
        "tp + fp + fn + tn AS rows_used",
        "tp + fn AS positives",
        "cutoff",
        "f1"
    )


def calibrated_adoption_flags(
    spark: SparkSession, data_dir: str, year: int = SNAPSHOT_YEAR - 1
) -> DataFrame:
    """Calibrate each run's cut-off on the years before ``year`` and use it to flag that year's districts.

    Runs with no calibration data fall back to the published cut-off.
    """
    calibration_df = read_scored_holdout(spark, data_dir).filter(
        F.col("data_year") < year
    )
    best_cutoffs = cutoffs.best_f1_cutoffs(
        cutoffs.count_by_score(calibration_df, _RUN_KEY), _RUN_KEY
    ).select(*_RUN_KEY, "cutoff")
    predictions = read_table(spark, data_dir, "holdout_scores").filter(
        F.col("data_year") == year
    )
    score = F.col("predicted_ev_share_pct")
    return (
        join_lookup(
            predictions.select(*_RUN_KEY, *OFFICE_KEY, score),
            materialize_if_large(best_cutoffs),
            _RUN_KEY,
        )
        .fillna({"cutoff": PUBLISHED_CUTOFF_PCT})
        .withColumn(
            "predicted_high_adoption",
            threshold_flag(finite_or_null(score), F.col("cutoff")),
        )
    )


def cutoff_confusion_by_state(
    spark: SparkSession, data_dir: str, cutoff: float = PUBLISHED_CUTOFF_PCT
) -> DataFrame:
    """Compute the confusion matrix and classification metrics at ``cutoff`` for each run and state."""
    predicted_positive = F.col("score") >= cutoff
    actual_positive = F.col("positive")
    confusion = (
        read_scored_holdout(spark, data_dir)
        .groupBy(*_RUN_KEY, "state")
        .agg(
            F.count_if(predicted_positive & actual_positive).alias("tp"),
            F.count_if(predicted_positive & ~actual_positive).alias("fp"),
            F.count_if(~predicted_positive & actual_positive).alias("fn"),
            F.count_if(~predicted_positive & ~actual_positive).alias("tn"),
        )
    )
    return cutoffs.with_rates(confusion)


def model_run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per model run; ``r2`` is null when all observed shares are equal."""
    metrics = (
        "count(*) AS rows_used",
        "avg(abs(error)) AS mae",
        "sqrt(avg(error * error)) AS rmse",
        "avg(error) AS bias",
        "if(min(observed) < max(observed), 1 - try_divide(avg(error * error), var_pop(observed)), NULL) AS r2",
    )
    errors = read_scored_holdout(spark, data_dir).withColumn(
        "error", F.expr("score - observed")
    )
    return errors.groupBy(*_RUN_KEY).agg(*map(F.expr, metrics))
