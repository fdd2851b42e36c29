"""Skew-tolerant deduplication of batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltatlas.operators.sifting import split_by_candidate_keys
from voltatlas.operators.sizing import is_small
from voltatlas.storage.scratch import materialize


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null ``key``, assuming rows with the same key are exact duplicates.

    Batch input is deduplicated on whole rows, which Spark also does map-side. Streaming input keeps only
    the keys in state, indefinitely. Spark would shuffle all duplicates of a key to one task, so the key is
    first salted with the input partition id to deduplicate each partition's rows separately.
    """
    if not df.isStreaming:
        return df.distinct() if is_small(df) else _drop_duplicate_rows(df, key)
    partially_deduplicated = df.withColumn(
        "_salt", F.spark_partition_id()
    ).dropDuplicates([key, "_salt"])
    return partially_deduplicated.drop("_salt").dropDuplicates([key])


def _drop_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """The distinct rows. The keys are counted first, so that rows without a copy needn't be shuffled."""
    duplicate_keys = (
        df.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1").select(key)
    )
    candidate_df, unique_df = split_by_candidate_keys(
        df, materialize(duplicate_keys), [key]
    )
    return unique_df.union(candidate_df.distinct())
