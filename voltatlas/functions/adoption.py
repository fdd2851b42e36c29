"""Expressions for EV sales, EV share and the high-adoption rules, using the standard column names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltatlas.domain import ADOPTION_THRESHOLDS_PCT
from voltatlas.functions.numbers import share_pct


def ev_sales() -> Column:
    """Return the sum of both electric vehicle classes as a bigint, or null if either is null."""
    return F.expr("CAST(pure_ev AS BIGINT) + electric_bov")


def ev_share_pct() -> Column:
    """Return ``ev_sales`` as a percentage of ``total_sales``."""
    return share_pct(F.col("ev_sales"), F.col("total_sales"))


def has_plausible_counts() -> Column:
    """Check that ``ev_sales`` is between 0 and a positive ``total_sales``. Models train only on rows that pass."""
    return F.expr("total_sales > 0 AND ev_sales >= 0 AND ev_sales <= total_sales")


def yearly_threshold_pct(
    thresholds: Mapping[int, float] = ADOPTION_THRESHOLDS_PCT,
) -> Column:
    """Return the high-adoption threshold for ``data_year``, or null if none is defined."""
    year_col = F.col("data_year")
    return F.coalesce(
        *[F.when(year_col == year, threshold) for year, threshold in thresholds.items()]
    )


def threshold_flag(value: Column, threshold: Column | float) -> Column:
    """Return 1 if ``value`` is at least ``threshold``, otherwise 0 (including when either is null)."""
    return F.when(value >= threshold, 1).otherwise(0)
