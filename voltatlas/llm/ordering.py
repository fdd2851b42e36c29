"""Deterministic pseudo-random ordering, with sampling and prefix sums that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudo-random value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows in ``key`` hash order, prefiltering before the single-task limit."""
    candidates = df.filter(uniform(key) * df.count() < 2 * max_rows + 100)
    return candidates.orderBy(uniform(key)).limit(max_rows)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    sort_key: Column,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same ``keys``, ordered by ``sort_key``, then ``ties``.

    ``sort_key`` is uniformly distributed from 0 to 1, so each group splits into equal ranges without sampling.
    Each range is summed in its own window partition, starting with an offset row that holds the total of all
    preceding ranges. ``df`` is read twice.
    """
    num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumns(
        {
            "_value": value,
            "_place": sort_key,
            "_stretch": F.floor(sort_key * num_ranges),
        }
    )
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = bucketed.groupBy(*keys, "_stretch").agg(
        F.sum(F.sum("_value")).over(preceding_ranges).alias("_value")
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy("_place", *ties)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = bucketed.unionByName(offsets, allowMissingColumns=True)
    summed = with_offsets.withColumn(
        output_col, F.zeroifnull(F.sum("_value").over(preceding_rows))
    )
    return summed.filter("_place IS NOT NULL").drop("_value", "_place", "_stretch")
