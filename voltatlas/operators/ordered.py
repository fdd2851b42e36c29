"""Skew-tolerant window functions: row numbers, running sums, totals, lag and lead.

Regular groups use a standard window. A group too large for one task is range-partitioned into blocks of
consecutive rows; the window then runs within each block, and a table with one row per block carries
counts, sums and boundary values across blocks. Both strategies give the same result.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voltatlas.operators.keyed import join_lookup
from voltatlas.operators.sizing import is_small, with_join_hint, get_task_row_limit
from voltatlas.storage.scratch import materialize

# Expected number of rows in the skew detection sample for a group at the task row limit.
_SAMPLE_ROWS_AT_LIMIT = 400

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class WindowFunction(ABC):
    """A window function that can be computed per block. ``among`` lists additional partition columns."""

    among: tuple[str, ...] = field(default=(), kw_only=True)

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Evaluate the function within a group or block."""

    @abstractmethod
    def carry(self, block_window: WindowSpec) -> Column:
        """Compute the value carried over from other blocks, using per-block aggregates."""

    @abstractmethod
    def corrected(self, value: Column, carry: Column) -> Column:
        """Combine the block-local ``value`` with ``carry`` to get the group-level result."""


@dataclass(frozen=True)
class RowNumber(WindowFunction):
    """The 1-based row number."""

    def over(self, window: WindowSpec) -> Column:
        return F.row_number().over(window).cast("bigint")

    def carry(self, block_window: WindowSpec) -> Column:
        return F.sum(F.count("*")).over(_preceding_frame(block_window))

    def corrected(self, value: Column, carry: Column) -> Column:
        return value + F.zeroifnull(carry)


@dataclass(frozen=True)
class PrecedingSum(WindowFunction):
    """The sum of a column over all preceding rows; null if they have no non-null value."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.column).over(_preceding_frame(window))

    def carry(self, block_window: WindowSpec) -> Column:
        return F.sum(F.sum(self.column)).over(_preceding_frame(block_window))

    def corrected(self, value: Column, carry: Column) -> Column:
        return F.coalesce(value + carry, value, carry)


@dataclass(frozen=True)
class Total(WindowFunction):
    """The sum of a column over the entire window partition."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.column).over(_unbounded_frame(window))

    def carry(self, block_window: WindowSpec) -> Column:
        return F.sum(F.sum(self.column)).over(_unbounded_frame(block_window))

    def corrected(self, value: Column, carry: Column) -> Column:
        return carry


@dataclass(frozen=True)
class Lag(WindowFunction):
    """The value of a column in the previous row."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return F.lag(self.column).over(window)

    def carry(self, block_window: WindowSpec) -> Column:
        prev_block_value = F.lag(F.max_by(self.column, "_place")).over(block_window)
        return F.struct(F.min("_place").alias("edge"), prev_block_value.alias("value"))

    def corrected(self, value: Column, carry: Column) -> Column:
        return _fill_block_boundary(value, carry)


@dataclass(frozen=True)
class Lead(WindowFunction):
    """The value of a column in the next row."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return F.lead(self.column).over(window)

    def carry(self, block_window: WindowSpec) -> Column:
        next_block_value = F.lead(F.min_by(self.column, "_place")).over(block_window)
        return F.struct(F.max("_place").alias("edge"), next_block_value.alias("value"))

    def corrected(self, value: Column, carry: Column) -> Column:
        return _fill_block_boundary(value, carry)


def apply_window_functions(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    /,
    *,
    most_rows: float = math.inf,
    **window_funcs: WindowFunction,
) -> DataFrame:
    """Add a column for each of ``window_funcs``, partitioned by ``keys`` and sorted by ``order``.

    Without keys, all rows form one group. Ties are broken arbitrarily but consistently across functions.
    ``most_rows`` is an upper bound on group size; providing it may avoid the skew detection pass.
    """
    if is_small(df) or most_rows <= get_task_row_limit(df.sparkSession):
        return _apply_windows_by_group(df, keys, order, window_funcs).drop("_place")
    group_hash = F.xxhash64(F.lit(0), *keys)
    large_groups = _find_large_groups(df.select(group_hash.alias("_group")))
    (skewed_row_count,) = large_groups.agg(F.sum("_rows")).first()
    if not skewed_row_count:
        return _apply_windows_by_group(df, keys, order, window_funcs).drop("_place")

    regular_df = df.join(
        with_join_hint(large_groups), group_hash == F.col("_group"), "left_anti"
    )
    skewed_df = df.join(
        with_join_hint(large_groups), group_hash == F.col("_group"), "left_semi"
    )
    spark = df.sparkSession
    # Blocks are hashed to shuffle partitions; a few per partition are enough to balance the load.
    max_blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(
        math.ceil(4 * skewed_row_count / get_task_row_limit(spark)), max_blocks
    )
    skewed_result = _apply_windows_by_block(
        skewed_df, keys, order, window_funcs, num_blocks
    )
    return (
        _apply_windows_by_group(regular_df, keys, order, window_funcs)
        .unionByName(skewed_result)
        .drop("_place")
    )


def _find_large_groups(groups: DataFrame) -> DataFrame:
    """Return groups above the task row limit, with estimated sizes. Sampling only affects the plan choice."""
    limit = get_task_row_limit(groups.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / limit)
    sizes = (
        groups.sample(fraction, seed=0)
        .groupBy("_group")
        .agg((F.count("*") / fraction).alias("_rows"))
    )
    return materialize(sizes.filter(F.col("_rows") > limit))


def _apply_windows_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    window_funcs: Mapping[str, WindowFunction],
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy(*order)

    def build_window(subgroup_keys: Sequence[str]) -> WindowSpec:
        # A subgroup needs no extra shuffle and inherits the group's tie-breaking order.
        return (
            Window.partitionBy(*keys, *subgroup_keys).orderBy("_place")
            if subgroup_keys
            else group_window
        )

    columns = {
        name: func.over(build_window(func.among)) for name, func in window_funcs.items()
    }
    subgroup_columns = {
        name: columns.pop(name) for name, func in window_funcs.items() if func.among
    }
    return df.withColumns(
        {"_place": F.row_number().over(group_window), **columns}
    ).withColumns(subgroup_columns)


def _apply_windows_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    window_funcs: Mapping[str, WindowFunction],
    num_blocks: int,
) -> DataFrame:
    # Salting lets duplicate rows span blocks. Materializing keeps the salt stable across task retries.
    salted = materialize(df.withColumn("_salt", F.monotonically_increasing_id()))
    partitioned = salted.repartitionByRange(num_blocks, *keys, *order, "_salt").drop(
        "_salt"
    )
    with_block_id = partitioned.withColumn("_block", F.spark_partition_id())
    # Range bounds are sampled, so materialize the blocks to give all downstream reads the same boundaries.
    result = block_results = materialize(
        _apply_windows_by_group(with_block_id, [*keys, "_block"], order, window_funcs)
    )
    for subgroup_keys in sorted({func.among for func in window_funcs.values()}):
        subgroup_funcs = {
            name: func
            for name, func in window_funcs.items()
            if func.among == subgroup_keys
        }
        block_keys = [*keys, *subgroup_keys, "_block"]
        block_window = Window.partitionBy(*keys, *subgroup_keys).orderBy("_block")
        carry = F.struct(
            *[
                func.carry(block_window).alias(name)
                for name, func in subgroup_funcs.items()
            ]
        )
        carry_df = materialize(
            block_results.groupBy(*block_keys).agg(carry.alias("_carry"))
        )
        corrected = {
            name: func.corrected(F.col(name), F.col("_carry")[name])
            for name, func in subgroup_funcs.items()
        }
        result = (
            join_lookup(result, with_join_hint(carry_df), block_keys)
            .withColumns(corrected)
            .drop("_carry")
        )
    return result.drop("_block")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _fill_block_boundary(value: Column, carry: Column) -> Column:
    return F.when(F.col("_place") == carry["edge"], carry["value"]).otherwise(value)
