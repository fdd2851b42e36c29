"""High-adoption flags, streaks and EV share quantiles for registration offices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.domain import FIRST_YEAR, OFFICE_KEY
from voltatlas.functions.adoption import threshold_flag, yearly_threshold_pct
from voltatlas.plans.market.panel import read_shares

_QUANTILES = {"p10_pct": 0.1, "p50_pct": 0.5, "p90_pct": 0.9}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def high_adoption_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each registration row is a high-adoption zone, using its year's EV share threshold."""
    shares_df = read_shares(spark, data_dir).withColumn(
        "threshold_pct", yearly_threshold_pct()
    )
    return shares_df.withColumn(
        "is_high_adoption_zone",
        threshold_flag(F.col("ev_share_pct"), F.col("threshold_pct")),
    )


def high_adoption_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each office's high-adoption years: count, first, last and longest consecutive streak."""
    high_adoption_df = high_adoption_flags(spark, data_dir).filter(
        "is_high_adoption_zone = 1"
    )
    # Encode years as a bitmask: bit_or deduplicates them, and a streak is a run of set bits.
    offices_df = high_adoption_df.groupBy(*OFFICE_KEY).agg(
        F.expr(f"bit_or(shiftleft(1L, data_year - {FIRST_YEAR})) AS year_bits"),
        F.min("data_year").alias("first_high_year"),
        F.max("data_year").alias("last_high_year"),
    )
    return offices_df.selectExpr(
        *OFFICE_KEY,
        "bit_count(year_bits) AS high_years",
        "first_high_year",
        "last_high_year",
        "length(array_max(split(bin(year_bits), '0'))) AS longest_streak",
    )


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quantiles of office EV shares per state and year, to assess the yearly thresholds."""
    shares_df = (
        read_shares(spark, data_dir)
        .filter("total_sales > 0")
        .dropna(subset=["data_year", "ev_sales"])
    )
    quantiles_df = shares_df.groupBy("state", "data_year").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(
            "ev_share_pct", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)
    }
    return quantiles_df.withColumns(quantile_columns).drop("quantiles")
