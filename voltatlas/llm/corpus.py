"""Read the corpus tables and join per-document results back to the full rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltatlas.operators.sizing import repartition_for_parallelism
from voltatlas.sources.tables import get_parquet_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MAX_DOC_ID = 2**63 - 1
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_parquet_path(data_dir, table_name)
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with enough partitions to use all cores.

    Also lowers the session's Arrow batch size unless it is already set. By default, each batch would hold
    up to 64 MB of text, with several copies in off-heap memory.
    """
    if documents.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        documents.sparkSession.conf.set(_BATCH_BYTES_CONF, "8m")
    return repartition_for_parallelism(
        documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")),
        "doc_id",
    )


def row_key(*extra_cols: str) -> Column:
    """Build a key from the id and a content hash, to distinguish documents with null or duplicate ids.

    Keys sort by id, with null ids last.
    """
    sort_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
    return F.struct(
        sort_id.alias("id"), F.xxhash64("text", *extra_cols).alias("content")
    )


def wrap_rows_in_struct(documents: DataFrame, key: Column) -> DataFrame:
    """Return ``key`` and the full ``row`` as a struct, to avoid name collisions with intermediate columns."""
    return documents.select(key.alias("key"), F.struct("*").alias("row"))


def join_selected_rows(
    documents: DataFrame, key: Column, selections: DataFrame
) -> DataFrame:
    """Join each row of ``selections``, which must be unique by ``key``, to one matching ``row`` of ``documents``.

    The text is shuffled once, on a key that spreads even the largest duplicate group across partitions.
    """
    # A struct join key would be cast, preventing the window from reusing the join's partitioning.
    join_keys = ["id", "content"]
    joined = (
        wrap_rows_in_struct(documents, key)
        .select("key.*", "row")
        .join(selections.select("*", "key.*"), join_keys)
    )
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("id"))
    return (
        joined.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .drop("repeat", *join_keys)
    )
