"""Incremental loads of workbooks not yet recorded in the file ledger."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.concurrency import run_concurrently
from voltatlas.plans.silver.ledger import FileLedger
from voltatlas.plans.silver.loads import parsed_workbooks
from voltatlas.plans.silver.tables import FAMILY_TABLES
from voltatlas.sources.landing import (
    FAMILIES,
    WorkbookFamily,
    is_selected,
    read_landing,
)
from voltatlas.storage.datasets import all_or_nothing
from voltatlas.storage.scratch import materialize, new_scratch_path

# Run cutoffs: the first quarter's files, the remaining files, then any late arrivals.
CATCH_UP_RUNS = (datetime(2026, 4, 1, tzinfo=UTC), None, None)


def append_workbooks(
    landed_df: DataFrame,
    ledger: FileLedger,
    run_no: int,
    families: Sequence[WorkbookFamily],
) -> None:
    """Append the workbooks in ``landed_df`` to the silver datasets and record them in ``ledger`` as one run.

    All writes share the ledger's transaction (``ledger.seal``). Rows from an interrupted run are never
    visible to readers or other jobs, so none are lost or duplicated, whatever happens before the retry.
    """
    spark = landed_df.sparkSession

    def append_family(family: WorkbookFamily) -> None:
        FAMILY_TABLES[family].dataset(spark, ledger.silver_dir, ledger.seal).append(
            batch.typed_rows(family), run_no
        )

    with parsed_workbooks(landed_df, families) as batch:
        write_ledger = partial(
            ledger.entries.append, batch.ledger_entries(run_no), run_no
        )
        run_concurrently(
            spark,
            write_ledger,
            *[partial(append_family, family) for family in families]
        )


def load_new_files(
    spark: SparkSession,
    landing: str,
    silver_dir: str,
    landed_before: datetime | None = None,
) -> int | None:
    """Load workbooks that aren't in the ledger. Return the run number, or None if no run was needed."""
    ledger = FileLedger(spark, silver_dir)
    landed_df = read_landing(spark, landing).filter(is_selected())
    if landed_before:
        landed_df = landed_df.filter(F.col("modified_at") < landed_before)
    if ledger.entries.exists():
        # Anti-join on paths only, so the content of processed files is never shuffled and rarely read.
        listing_df = landed_df.select("file_path", "modified_at")
        new_files_df = materialize(
            listing_df.join(ledger.entries.read(), "file_path", "left_anti")
        )
        (min_modified_micros,) = new_files_df.selectExpr(
            "unix_micros(min(modified_at))"
        ).first()
        if min_modified_micros is None:
            return None
        recent_df = landed_df.filter(
            F.col("modified_at") >= F.timestamp_micros(F.lit(min_modified_micros))
        )
        landed_df = recent_df.join(new_files_df, "file_path", "left_semi")
    run_no = ledger.last_run_no() + 1
    with all_or_nothing(spark, silver_dir) as transaction:
        append_workbooks(
            landed_df, FileLedger(spark, silver_dir, transaction), run_no, FAMILIES
        )
    return run_no


def landing_incremental_load(
    spark: SparkSession,
    landing: str,
    silver_dir: str | None = None,
    runs: Sequence[datetime | None] = CATCH_UP_RUNS,
) -> DataFrame:
    """Load the landing zone incrementally and return the ledger of processed files.

    ``runs`` holds one cutoff per run. Each run considers files that landed before it, or all files if None.
    """
    silver_dir = silver_dir or new_scratch_path(spark, "silver")
    for landed_before in runs:
        load_new_files(spark, landing, silver_dir, landed_before)
    return (
        FileLedger(spark, silver_dir)
        .latest()
        .select("file_path", "family", "run_no", "status", "rows_loaded")
    )
