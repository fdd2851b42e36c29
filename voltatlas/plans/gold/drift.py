"""Measure feature drift between the current year and the model's training history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.domain import SNAPSHOT_YEAR
from voltatlas.operators.ordered import PrecedingSum, Total, apply_window_functions
from voltatlas.operators.sizing import materialize_if_large
from voltatlas.plans.gold.market import market_features
from voltatlas.sources.tables import read_table
from voltatlas.storage.scratch import materialize

MONITORED_FEATURES = (
    "total_sales",
    "ev_sales",
    "total_sales_yoy_growth_pct",
    "ev_sales_yoy_growth_pct",
    "ev_share_pct",
    "district_encoded",
)

# Nulls go in an extra bin after the decile bins.
_DECILES = 10
# Added to every bin to avoid log(0) for empty bins.
_PSEUDOCOUNT = 0.5


def snapshot_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of each gold feature, per state and nationwide (null state).

    Values are binned at the exact nationwide deciles of the historical data. As a rule of thumb, a ``psi``
    above 0.25 indicates enough drift that the model's predictions should be reviewed.
    """
    features = market_features(read_table(spark, data_dir, "registrations"))
    # Round the mean so that floating-point differences from summation order don't affect binning.
    rounded = materialize(
        features.withColumn("district_encoded", F.round("district_encoded", 6))
    )
    values = rounded.withColumn(
        "is_history", F.col("data_year") < SNAPSHOT_YEAR
    ).unpivot(["state", "is_history"], MONITORED_FEATURES, "feature", "value")
    with_edges = values.join(
        F.broadcast(_compute_decile_edges(values.filter("is_history"))),
        "feature",
        "left",
    )
    bin_index = sum(
        F.when(F.get("edges", k) < F.col("value"), 1).otherwise(0)
        for k in range(_DECILES - 1)
    )
    binned = with_edges.withColumn(
        "bin", F.when(F.isnull("value"), _DECILES).otherwise(bin_index)
    )

    counts = binned.groupBy("feature", "state", "is_history", "bin").count()
    region_counts = counts.withColumn(
        "state", F.explode(F.array_distinct(F.array("state", F.lit(None))))
    )
    histograms = region_counts.groupBy("feature", "state").agg(
        *_build_histogram(F.col("is_history"), "history"),
        *_build_histogram(~F.col("is_history"), "snapshot"),
    )
    psi_terms = F.zip_with(
        _compute_smoothed_shares("history"),
        _compute_smoothed_shares("snapshot"),
        lambda p, q: (q - p) * F.ln(q / p),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    nonempty_histograms = histograms.filter("history_rows > 0 AND snapshot_rows > 0")
    return nonempty_histograms.select(
        "feature", "state", "history_rows", "snapshot_rows", psi.alias("psi")
    )


def _compute_decile_edges(values: DataFrame) -> DataFrame:
    """Return one row per feature with its nine exact decile boundaries."""
    counts = materialize_if_large(
        values.dropna(subset="value").groupBy("feature", "value").count()
    )
    cumulative_counts = apply_window_functions(
        counts,
        ["feature"],
        ["value"],
        before=PrecedingSum("count"),
        total=Total("count"),
    )
    deciles_crossed = (
        f"(before + count) * {_DECILES} DIV total - before * {_DECILES} DIV total"
    )
    edges = cumulative_counts.fillna({"before": 0}).selectExpr(
        "feature", f"explode(array_repeat(value, int({deciles_crossed}))) AS edge"
    )
    return edges.groupBy("feature").agg(
        F.slice(F.sort_array(F.collect_list("edge")), 1, _DECILES - 1).alias("edges")
    )


def _build_histogram(row_filter: Column, name: str) -> tuple[Column, Column]:
    def count_rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    bins = F.array(
        *[
            count_rows(row_filter & (F.col("bin") == bin_index))
            for bin_index in range(_DECILES + 1)
        ]
    )
    return bins.alias(name), count_rows(row_filter).alias(f"{name}_rows")


def _compute_smoothed_shares(name: str) -> Column:
    return F.transform(
        name,
        lambda count: (count + _PSEUDOCOUNT)
        / (F.col(f"{name}_rows") + _PSEUDOCOUNT * (_DECILES + 1)),
    )
