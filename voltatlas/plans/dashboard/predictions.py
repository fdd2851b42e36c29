"""Read-only access to the predictions table, and the figures that every dashboard page starts from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.domain import OFFICE_KEY, PUBLISHED_CUTOFF_PCT
from voltatlas.functions.adoption import threshold_flag
from voltatlas.functions.numbers import finite_or_null
from voltatlas.operators.keyed import get_max_row_per_key
from voltatlas.sources.tables import read_table
from voltatlas.storage.datasets import MissingTableError

PREDICTION = "predicted_ev_share_pct"
POINTS = "total_operational_charging_points"
RATIO = "charger_to_market_ratio"


def read_predictions(
    spark: SparkSession, data_dir: str, **filters: str | None
) -> DataFrame:
    """Read the scored rows, replace NaN and infinities with null, and add ``predicted_high_adoption``.

    ``filters`` restricts the rows to a ``state`` or ``district`` (case-insensitive). The values are bound as
    literals, which allows predicate pushdown and prevents SQL injection. The flag uses the table's
    ``cutoff`` column, falling back to the published cutoff where it is null.
    """
    try:
        df = read_table(spark, data_dir, "scored_districts")
    except MissingTableError:
        raise MissingTableError(
            f"The predictions table 'scored_districts' is missing from {data_dir}. Run a refresh to create it."
        ) from None
    for column, value in filters.items():
        if value is not None:
            df = df.filter(F.col(column) == value.lower())
    df = df.withColumns(
        {name: finite_or_null(F.col(name)) for name in (PREDICTION, RATIO)}
    )
    cutoff = F.coalesce("cutoff", F.lit(PUBLISHED_CUTOFF_PCT))
    return df.withColumn(
        "predicted_high_adoption", threshold_flag(F.col(PREDICTION), cutoff)
    ).drop("cutoff")


def deduplicate_districts(predictions: DataFrame) -> DataFrame:
    """Keep the row with the most charging points for each district, dropping rows with a null key."""
    valid_df = predictions.dropna(subset=OFFICE_KEY)
    return get_max_row_per_key(
        valid_df, OFFICE_KEY, [POINTS, RATIO, PREDICTION, "total_sales"]
    )


def compute_state_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the row count, mean charger ratio and total charging points over all rows of each state."""
    return (
        predictions.filter("state IS NOT NULL")
        .groupBy("state")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(RATIO).alias("state_avg_ratio"),
            F.sum(POINTS).alias("state_points"),
        )
    )
