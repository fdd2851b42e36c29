"""Size checks that operators use to choose an execution plan. They never affect results.

They are controlled by two session settings:

``spark.voltatlas.smallInputBytes``
    The maximum total file size that one task can easily process.
``spark.voltatlas.taskRows``
    The maximum number of rows from one group to assign to a single task.

Input within both limits can't overload a task however skewed it is, so the extra skew handling jobs are
skipped. File size alone is not enough: millions of identical rows compress to a few kilobytes.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.storage import files
from voltatlas.storage.scratch import materialize

SMALL_INPUT_SETTING = "spark.voltatlas.smallInputBytes"
TASK_ROWS_SETTING = "spark.voltatlas.taskRows"

# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 16 * 2**10
# Sources with more files than this are treated as large to avoid reading every Parquet footer.
_MAX_FOOTER_READS = 64


def get_small_input_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes at which input is considered small."""
    return int(spark.conf.get(SMALL_INPUT_SETTING, str(8 * 2**20)))


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "250000"))


def get_source_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df``; very large if a source's size is unknown."""
    return sum(int(source.stats().sizeInBytes()) for source in _get_plan_leaves(df))


def is_small(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is within the size and row limits for a single task."""
    spark = df.sparkSession
    if get_source_bytes(df) > get_small_input_bytes(spark):
        return False
    relations = [
        source.relation()
        for source in _get_plan_leaves(df)
        if source.nodeName() == "LogicalRelation"
    ]
    listings = [
        relation.inputFiles()
        for relation in relations
        if relation.toString() == "parquet"
    ]
    if any(len(listing) > _MAX_FOOTER_READS for listing in listings):
        return False
    paths = {path for listing in listings for path in listing}
    return sum(
        files.read_parquet_row_count(spark, path) for path in paths
    ) <= get_task_row_limit(spark)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse if it is large; small inputs are cheap to recompute.

    This also prepares an aggregate for joining back to a large DataFrame. Once materialized, it is broadcast
    if its actual size allows; otherwise it is reshuffled, which Spark requires to split a skewed join.
    """
    return df if is_small(df) else materialize(df)


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by its unique ``keys`` before expensive work, if its input would leave cores idle."""
    spark = df.sparkSession
    source_bytes = get_source_bytes(df)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, source_bytes // _MIN_TASK_BYTES)
    if num_partitions <= 1 or source_bytes > num_cores * get_small_input_bytes(spark):
        return df
    # An already repartitioned DataFrame may involve far more work than its source size suggests.
    is_repartitioned = (
        "RepartitionByExpression" in df._jdf.queryExecution().analyzed().toString()
    )
    return df if is_repartitioned else df.repartition(num_partitions, *keys)


def coalesce_for_write(df: DataFrame) -> DataFrame:
    """Undo `repartition_for_parallelism` before a write, so a small load doesn't produce a tiny file per core."""
    return df.hint("rebalance") if is_small(df) else df


def with_join_hint(materialized_df: DataFrame) -> DataFrame:
    """Add a hint for joining a materialized table to exploded rows, whose size the planner underestimates.

    The table is broadcast if it `is_small`, and sort-merge joined otherwise. Either way the
    exploded side is never broadcast.
    """
    return (
        F.broadcast(materialized_df)
        if is_small(materialized_df)
        else materialized_df.hint("merge")
    )


def _get_plan_leaves(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]
