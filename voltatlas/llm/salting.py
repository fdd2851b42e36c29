"""Salted lookup joins for skewed keys, where one line, source or duplicate group may account for many of the rows.

Adaptive query execution is not enough here. It skips skew handling when the next aggregation shares the join
key, and it detects skew by compressed size, which stays small even for millions of rows with the same key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltatlas.operators.keyed import join_lookup
from voltatlas.operators.sizing import is_small, get_task_row_limit
from voltatlas.storage.scratch import materialize

_MAX_HOT_KEYS = 2**16
# Number of rows sampled per full slice when detecting hot keys.
_SAMPLES_PER_SLICE = 32


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt: Column | None = None
) -> DataFrame:
    """Inner join two materialized tables with null-safe equality. ``lookup`` must have one row per ``key``.

    A small ``lookup`` is broadcast. Otherwise the rows of each hot key are distributed across slices small
    enough for one task. ``salt`` is a hash that distinguishes rows. It defaults to a hash of the file name
    and row index, which separates even duplicate rows and is stable across task retries.
    """
    if is_small(lookup):
        return _inner_join_lookup(df, F.broadcast(lookup), [key])
    if salt is None:
        salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    salted = df.withColumn("_salt", salt)
    hot_keys = F.broadcast(materialize(_find_hot_keys(salted, key)))
    num_slices = F.coalesce("_slices", F.lit(1))
    sliced = join_lookup(salted, hot_keys, [key]).withColumn(
        "_slice", F.pmod("_salt", num_slices)
    )
    replicated = join_lookup(lookup, hot_keys, [key]).withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    return _inner_join_lookup(
        sliced.drop("_salt", "_slices"), replicated.drop("_slices"), [key, "_slice"]
    ).drop("_slice")


def _find_hot_keys(salted: DataFrame, key: str) -> DataFrame:
    """Return keys that need multiple ``_slices``. Slice size grows with the input to cap them near `_MAX_HOT_KEYS`.

    Counts are estimated from a sample, which affects task sizes but never the join result.
    """
    rows_per_slice = max(
        get_task_row_limit(salted.sparkSession), salted.count() // _MAX_HOT_KEYS
    )
    sample_interval = max(1, rows_per_slice // _SAMPLES_PER_SLICE)
    sample_counts = (
        salted.filter(F.pmod("_salt", F.lit(sample_interval)) == 0).groupBy(key).count()
    )
    return sample_counts.select(
        key, F.ceil(F.col("count") * sample_interval / rows_per_slice).alias("_slices")
    ).filter("_slices > 1")


def _inner_join_lookup(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    return (
        join_lookup(df, lookup.withColumn("_found", F.lit(True)), keys)
        .filter("_found")
        .drop("_found")
    )
