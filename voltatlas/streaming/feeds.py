"""Read tables and the landing zone as streams, and run streaming queries with a micro-batch handler."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from voltatlas.sources.landing import LANDING_TABLE, is_landing_table
from voltatlas.sources.tables import SCHEMAS
from voltatlas.sources.trees import LISTING_COLUMNS, list_tree, with_content
from voltatlas.storage import files
from voltatlas.storage.scratch import cleaned_up, new_scratch_path

BatchHandler = Callable[[DataFrame, int], None]

# By default Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
# State grows unbounded without a watermark, so keep it on disk in RocksDB with changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    ``files_per_batch`` limits the work between checkpoints. If ``poll_every`` is set (e.g. '1 minute'),
    the stream runs until stopped; otherwise it processes all available data and terminates.
    """

    files_per_batch: int = 10_000
    poll_every: str | None = None


AVAILABLE_NOW = Pace()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, trigger_config: Pace
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    # A glob pattern can also match a single file; a plain path would have to be a folder.
    return (
        _build_stream_reader(spark, trigger_config)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def run_landing_stream(
    spark: SparkSession,
    landing: str,
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger_config: Pace,
) -> None:
    """Process incoming files from a landing table or folder tree with `run_stream`.

    Spark's file source would miss some files in a tree. Instead, the tree is listed on the executors, new
    paths are appended to an arrivals table next to the checkpoint, and the stream reads that table.
    """
    if is_landing_table(spark, landing):
        run_stream(
            stream_table(spark, landing, LANDING_TABLE, trigger_config),
            handler,
            checkpoint_dir,
            trigger_config,
        )
        return
    arrivals_dir = f"{checkpoint_dir}_arrivals"
    files.make_folder(spark, arrivals_dir)

    def process_listing_batch(listing_df: DataFrame, batch_id: int) -> None:
        handler(with_content(listing_df, landing), batch_id)

    def ingest_new_files(is_first: bool) -> None:
        with cleaned_up():
            known_files_df = spark.read.schema(LISTING_COLUMNS).parquet(arrivals_dir)
            new_files_df = list_tree(spark, landing).join(
                known_files_df, "file_path", "left_anti"
            )
            if not is_first and new_files_df.isEmpty():
                return
            new_files_df.hint("rebalance").write.option(
                "maxRecordsPerFile", trigger_config.files_per_batch
            ).parquet(arrivals_dir, "append")
        arrivals_df = (
            _build_stream_reader(spark, Pace(files_per_batch=1))
            .schema(LISTING_COLUMNS)
            .parquet(arrivals_dir)
        )
        run_stream(arrivals_df, process_listing_batch, checkpoint_dir, AVAILABLE_NOW)

    ingest_new_files(is_first=True)
    if trigger_config.poll_every:
        timer_df = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        run_stream(
            timer_df,
            lambda *_: ingest_new_files(is_first=False),
            new_scratch_path(spark, "clock"),
            trigger_config,
        )


def run_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger_config: Pace,
) -> None:
    """Call ``handler`` with each micro-batch's new or updated rows and a batch ID that is stable across replays."""
    trigger_kwargs = (
        {"processingTime": trigger_config.poll_every}
        if trigger_config.poll_every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(cleaned_up()(handler))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_kwargs)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _build_stream_reader(spark: SparkSession, trigger_config: Pace) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store settings not already set on the session. A query copies them when it starts."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
