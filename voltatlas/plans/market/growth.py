"""Year-over-year growth and target encodings based strictly on calendar years.

Rows are first aggregated to one per year, so window partitions stay small regardless of how many
input rows an office or state has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltatlas.domain import OFFICE_KEY, OFFICE_YEAR_KEY, SNAPSHOT_YEAR
from voltatlas.functions.numbers import growth_pct
from voltatlas.operators.keyed import get_max_row_per_key, join_lookup
from voltatlas.operators.sizing import materialize_if_large
from voltatlas.plans.market.panel import compare_latest_two_years, read_shares


def calendar_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth against the previous calendar year only, so gaps and revisions don't distort it."""
    measures = ("total_sales", "ev_sales")
    sales_df = (
        read_shares(spark, data_dir)
        .select(*OFFICE_YEAR_KEY, *measures)
        .dropna(subset=OFFICE_YEAR_KEY)
    )
    prev_year_window = (
        Window.partitionBy(*OFFICE_KEY).orderBy("data_year").rangeBetween(-1, -1)
    )
    prev_columns = {
        f"prev_{name}": F.max(name).over(prev_year_window) for name in measures
    }
    growth_columns = {
        f"{name}_yoy_growth_pct": growth_pct(F.col(name), F.col(f"prev_{name}"))
        for name in measures
    }
    return (
        get_max_row_per_key(sales_df, OFFICE_YEAR_KEY, measures)
        .withColumns(prev_columns)
        .withColumns(growth_columns)
    )


def leak_free_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode office and state by mean EV share, using only prior years to avoid leakage."""
    shares_df = read_shares(spark, data_dir).filter("data_year IS NOT NULL")
    office_means_df = _compute_prior_years_mean(
        shares_df, OFFICE_KEY, "district_prior_pct"
    )
    state_means_df = _compute_prior_years_mean(shares_df, ["state"], "state_prior_pct")
    encoded_df = join_lookup(
        office_means_df, materialize_if_large(state_means_df), ["state", "data_year"]
    )
    return encoded_df.withColumn(
        "district_encoded", F.coalesce("district_prior_pct", "state_prior_pct")
    )


def top_growth_districts(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return each state's ``top`` offices by EV share gain from the previous year to the snapshot year."""
    rank_window = Window.partitionBy("state").orderBy(F.desc("gain_points"), "district")
    # Spark pushes the rank limit down into each task, so only the top-ranked rows are shuffled.
    ranked_df = compare_latest_two_years(read_shares(spark, data_dir)).withColumn(
        "rank_no", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("rank_no") <= top).selectExpr(
        "state",
        "rank_no",
        "district",
        f"before.ev_share_pct AS share_{SNAPSHOT_YEAR - 1}_pct",
        f"now.ev_share_pct AS share_{SNAPSHOT_YEAR}_pct",
        "gain_points",
    )


def _compute_prior_years_mean(
    shares_df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    prior_years_window = (
        Window.partitionBy(*keys)
        .orderBy("data_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total, count = (
        F.sum(agg_func("ev_share_pct")).over(prior_years_window)
        for agg_func in (F.sum, F.count)
    )
    return shares_df.groupBy(*keys, "data_year").agg(
        F.try_divide(total, count).alias(output_column)
    )
