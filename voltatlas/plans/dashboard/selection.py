"""Dashboard filter options and metric lookups for the selected state or district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.domain import OFFICE_KEY
from voltatlas.operators.ordered import RowNumber, apply_window_functions
from voltatlas.operators.sizing import materialize_if_large
from voltatlas.plans.dashboard.predictions import (
    POINTS,
    PREDICTION,
    RATIO,
    deduplicate_districts,
    read_predictions,
    compute_state_metrics,
)

# Initial selection when the dashboard opens.
DEFAULT_STATE = "VELMORA"
DEFAULT_DISTRICT = "TARVANDI CENTRAL RTO"


def state_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dashboard's state options, upper-cased and numbered in sort order."""
    states = read_predictions(spark, data_dir).select(
        F.upper("state").alias("state_option")
    )
    return _with_option_number(states, [], "state_option")


def district_options(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """List the dashboard's district options for each state, or for the selected one."""
    predictions = read_predictions(spark, data_dir, state=state)
    districts = predictions.select(
        "state", F.upper("district").alias("district_option")
    )
    return _with_option_number(districts, ["state"], "district_option")


def district_lookup(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    district: str = DEFAULT_DISTRICT,
) -> DataFrame:
    """Return the prediction and charger metrics for the selected district, or no rows if it is unknown."""
    selected = deduplicate_districts(
        read_predictions(spark, data_dir, state=state, district=district)
    )
    return selected.select(
        *OFFICE_KEY, PREDICTION, "predicted_high_adoption", POINTS, RATIO
    )


def state_indicators(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Compute the mean charger-to-market ratio and total charging points for each state, or the selected one."""
    return compute_state_metrics(read_predictions(spark, data_dir, state=state))


def system_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean charging points per scored row, used as the baseline for dashboard alerts."""
    return read_predictions(spark, data_dir).agg(
        F.zeroifnull(F.avg(POINTS)).alias("avg_chargers"),
        F.count(POINTS).alias("rows_used"),
    )


def _with_option_number(
    options: DataFrame, keys: list[str], option_col: str
) -> DataFrame:
    ranked = apply_window_functions(
        materialize_if_large(options.distinct().dropna()),
        keys,
        [option_col],
        option_no=RowNumber(),
    )
    return ranked.withColumn("option_no", F.col("option_no").cast("int"))
