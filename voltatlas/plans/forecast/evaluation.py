"""Evaluate EV share regressors on held-out years."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.concurrency import run_concurrently
from voltatlas.domain import OFFICE_YEAR_KEY, SNAPSHOT_YEAR
from voltatlas.functions.adoption import has_plausible_counts
from voltatlas.models.features import feature_table
from voltatlas.models.regressors import (
    CANDIDATES,
    PREDICTION,
    RIDGE,
    Candidate,
    with_predictions,
)
from voltatlas.models.runs import Trial, record_run
from voltatlas.models.share import ShareModel
from voltatlas.operators.keyed import join_lookup
from voltatlas.plans.forecast.stage import model_folder
from voltatlas.plans.market.panel import read_shares
from voltatlas.storage.scratch import new_scratch_path

BACKTEST_YEARS = tuple(range(SNAPSHOT_YEAR - 3, SNAPSHOT_YEAR))
VALIDATION_YEAR = SNAPSHOT_YEAR - 1

_SELECTION_COLUMNS = "candidate string, train_rows bigint, validation_rows bigint, mae double, chosen boolean"


def share_model_backtest(
    spark: SparkSession, data_dir: str, years: Sequence[int] = BACKTEST_YEARS
) -> DataFrame:
    """Predict each test year with a model trained on prior years, and include the state-mean baseline."""
    shares, features = _read_rows_and_features(spark, data_dir)
    year_col = F.col("data_year")

    def predict(test_year: int) -> DataFrame:
        regressor = RIDGE.fit(features.filter(year_col < test_year))
        return with_predictions(features.filter(year_col == test_year), regressor)

    predictions = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *[partial(predict, year) for year in years]),
    )
    scored = join_lookup(
        shares.filter(year_col.isin(*years)), predictions, OFFICE_YEAR_KEY
    ).filter("earlier_rows > 0")
    return scored.selectExpr(
        *OFFICE_YEAR_KEY,
        "ev_share_pct",
        "earlier_rows AS train_rows",
        "state_mean_pct AS baseline_pct",
        PREDICTION,
    )


def share_model_selection(
    spark: SparkSession,
    data_dir: str,
    serving_dir: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Validate candidate regressors on the last full year, record each in the run table and save the best."""
    shares, features = _read_rows_and_features(spark, data_dir)
    is_training = f"data_year < {VALIDATION_YEAR}"
    is_validation = f"data_year = {VALIDATION_YEAR}"
    split_sizes = features.selectExpr(
        f"sum(rows) FILTER (WHERE {is_training}) AS train_rows",
        f"sum(rows) FILTER (WHERE {is_validation}) AS validation_rows",
    ).first()
    if not all(split_sizes):
        return spark.createDataFrame([], _SELECTION_COLUMNS)

    def validate(candidate: Candidate) -> tuple[float, Candidate, Model | None]:
        regressor = candidate.fit(features.filter(is_training))
        predictions = with_predictions(features.filter(is_validation), regressor)
        scored = join_lookup(shares.filter(is_validation), predictions, OFFICE_YEAR_KEY)
        return (
            scored.selectExpr(f"avg(abs({PREDICTION} - ev_share_pct))").first()[0],
            candidate,
            regressor,
        )

    results = run_concurrently(
        spark, *[partial(validate, candidate) for candidate in candidates]
    )
    _, best_candidate, regressor = min(
        results, key=lambda result: (result[0], result[1].name)
    )
    model_dir = model_folder(serving_dir or new_scratch_path(spark, "serving"))
    saved_to = ShareModel.calibrate(regressor, features, SNAPSHOT_YEAR).save(model_dir)
    trials = [
        Trial(
            candidate,
            {**split_sizes.asDict(), "mae": mae},
            saved_to if candidate is best_candidate else None,
        )
        for mae, candidate, _ in results
    ]
    return record_run(spark, model_dir, trials).selectExpr(
        "candidate",
        "CAST(metrics.train_rows AS BIGINT) AS train_rows",
        "CAST(metrics.validation_rows AS BIGINT) AS validation_rows",
        "metrics.mae",
        "saved_to IS NOT NULL AS chosen",
    )


def _read_rows_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    shares = read_shares(spark, data_dir).filter(
        has_plausible_counts() & (F.col("data_year") < SNAPSHOT_YEAR)
    )
    return shares, feature_table(shares, SNAPSHOT_YEAR)
