"""Read and reshape the registrations table as an office-year panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.domain import OFFICE_KEY, OFFICE_YEAR_KEY, SNAPSHOT_YEAR
from voltatlas.functions.adoption import ev_sales, ev_share_pct
from voltatlas.sources.tables import read_table

# Below this annual sales volume, an office's EV share is too volatile to compare with others.
MIN_COMPARABLE_SALES = 100


def read_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return office, year, ``total_sales``, ``ev_sales`` and unrounded ``ev_share_pct`` per registration row."""
    registrations_df = read_table(spark, data_dir, "registrations")
    sales_df = registrations_df.select(
        *OFFICE_YEAR_KEY, "total_sales", ev_sales().alias("ev_sales")
    )
    return sales_df.withColumn("ev_share_pct", ev_share_pct())


def pivot_years(shares_df: DataFrame, years: dict[str, int]) -> DataFrame:
    """Pivot to one row per office, with a metrics struct for each of ``years`` (null if it has no data).

    Rows with a null district are dropped. Duplicate or revised office-year rows are deduplicated by
    keeping the one with the highest ``total_sales``.
    """
    metrics_expr = "struct(total_sales, ev_sales, ev_share_pct)"
    year_columns = [
        F.expr(f"max(if(data_year = {year}, {metrics_expr}, NULL)) AS {name}")
        for name, year in years.items()
    ]
    filtered_df = shares_df.filter(
        F.isnotnull("district") & F.col("data_year").isin(list(years.values()))
    )
    return filtered_df.groupBy(*OFFICE_KEY).agg(*year_columns)


def compare_latest_two_years(shares_df: DataFrame) -> DataFrame:
    """Return the ``before`` and ``now`` structs and ``gain_points`` for offices comparable in both years."""
    comparable_df = shares_df.filter(
        F.isnotnull("ev_sales") & (F.col("total_sales") >= MIN_COMPARABLE_SALES)
    )
    pivoted_df = pivot_years(
        comparable_df, {"before": SNAPSHOT_YEAR - 1, "now": SNAPSHOT_YEAR}
    )
    gains_df = pivoted_df.withColumn(
        "gain_points", F.expr("now.ev_share_pct - before.ev_share_pct")
    )
    return gains_df.filter("gain_points IS NOT NULL")
