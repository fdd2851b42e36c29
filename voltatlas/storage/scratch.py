"""Working space in the folder that all executors share, ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from voltatlas.storage import files

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "cleaning_block", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _create_local_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage. Jobs write there when no output folder is given."""
    return (
        f"{get_scratch_root(spark).rstrip('/')}/voltatlas/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss and gives the planner accurate size
    statistics. The files are deleted when the application or an enclosing `cleaned_up` block exits.
    """
    if stack := _cleanup_stack.get():
        return stack.enter_context(staged(rows))
    folder = new_scratch_path(rows.sparkSession, "step")
    materialized_df = _store(rows, folder)
    fs, hadoop_path = files.locate(rows.sparkSession, folder)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on block exit. The result is only valid inside the block."""
    folder = new_scratch_path(rows.sparkSession, "step")
    fs, hadoop_path = files.locate(rows.sparkSession, folder)
    try:
        yield _store(rows, folder)
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def cleaned_up() -> Iterator[None]:
    """Delete data materialized inside the block on exit. All results must be written out before then."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="voltatlas-")


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
