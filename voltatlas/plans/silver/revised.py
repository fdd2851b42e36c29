"""Update the silver layer when workbooks are redelivered at the same path with changed content."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.concurrency import run_concurrently
from voltatlas.plans.silver.incremental import append_workbooks
from voltatlas.plans.silver.ledger import FileLedger
from voltatlas.plans.silver.tables import FAMILY_TABLES
from voltatlas.sources.landing import FAMILIES, is_selected, read_landing
from voltatlas.sources.tables import get_parquet_path, read_table
from voltatlas.storage import files
from voltatlas.storage.datasets import ORIGIN_COLUMN, Dataset, all_or_nothing
from voltatlas.storage.scratch import materialize, new_scratch_path, staged

REVISIONS_TABLE = "landing_revisions"
# Run cutoffs: before any revision, in the last week of August, the remaining revisions, then any late arrivals.
REVISION_RUNS = (
    datetime.min.replace(tzinfo=UTC),
    datetime(2026, 8, 26, tzinfo=UTC),
    None,
    None,
)


def read_revised_landing(
    spark: SparkSession, landing: str, revised_before: datetime | None = None
) -> DataFrame:
    """Return ``file_path`` and ``file_bytes`` for each landed file, with revisions applied.

    In a directory tree, a revision overwrites the file. For a landing table, revisions are stored in
    ``landing_revisions``, and the latest one before ``revised_before`` is used.
    """
    landed_df = read_landing(spark, landing).select("file_path", "file_bytes")
    if not files.exists(spark, get_parquet_path(landing, REVISIONS_TABLE)):
        return landed_df
    revisions_df = read_table(spark, landing, REVISIONS_TABLE)
    if revised_before:
        revisions_df = revisions_df.filter(
            F.col("modified_at")
            < F.timestamp_seconds(F.lit(revised_before.timestamp()))
        )
    # Select the latest revision from metadata only, to avoid shuffling file content.
    latest_id = F.max_by("revision_id", F.struct("modified_at", "revision_id")).alias(
        "revision_id"
    )
    latest_df = materialize(revisions_df.groupBy("file_path").agg(latest_id))
    revised_df = revisions_df.join(latest_df, "revision_id", "left_semi").select(
        *landed_df.columns
    )
    return landed_df.join(latest_df, "file_path", "left_anti").unionByName(revised_df)


def load_changed_files(landed_df: DataFrame, silver_dir: str) -> int:
    """Load workbooks that are new or have changed since they were last processed. Return the run number.

    A revised file's previous rows are deleted even if the new version is invalid. File sizes and timestamps
    are not trusted, so every workbook is read and hashed, but only changed ones are parsed. An interrupted
    run commits nothing.
    """
    spark = landed_df.sparkSession
    workbooks_df = landed_df.filter(is_selected())
    with all_or_nothing(spark, silver_dir) as transaction:
        ledger = FileLedger(spark, silver_dir, transaction)
        run_no = ledger.last_run_no() + 1
        if run_no == 1:
            append_workbooks(workbooks_df, ledger, run_no, FAMILIES)
            return run_no
        digests_df = workbooks_df.select(
            "file_path", F.sha2("file_bytes", 256).alias("landed_digest")
        )
        mismatched_df = digests_df.join(ledger.latest(), "file_path", "left").filter(
            "landed_digest IS DISTINCT FROM digest"
        )
        with staged(
            mismatched_df.select("file_path", "family", "rows_loaded")
        ) as changed_df:
            if changed_df.isEmpty():
                ledger.entries.append(ledger.entries.read().limit(0), run_no)
                return run_no
            stale = changed_df.filter("rows_loaded > 0")
            delete_tasks = [
                partial(
                    _delete_stale_rows,
                    table.dataset(spark, silver_dir, transaction),
                    stale.filter(stale.family == family.name),
                )
                for family, table in FAMILY_TABLES.items()
            ]
            run_concurrently(spark, *delete_tasks)
            append_workbooks(
                workbooks_df.join(changed_df, "file_path", "left_semi"),
                ledger,
                run_no,
                FAMILIES,
            )
    return run_no


def landing_revised_file_reload(
    spark: SparkSession,
    landing: str,
    silver_dir: str | None = None,
    runs: Sequence[datetime | None] = REVISION_RUNS,
) -> DataFrame:
    """Replace the silver rows of changed workbooks and report each file's row count and control total.

    ``runs`` holds one cutoff per run. Each run considers revisions made before it, or all revisions if None.
    """
    silver_dir = silver_dir or new_scratch_path(spark, "silver")
    for revised_before in runs:
        load_changed_files(
            read_revised_landing(spark, landing, revised_before), silver_dir
        )
    silver_dfs = (
        table.dataset(spark, silver_dir)
        .read(with_origin=True)
        .select(ORIGIN_COLUMN, table.control_column)
        for table in FAMILY_TABLES.values()
    )
    combined_df = reduce(DataFrame.union, silver_dfs).toDF("file_path", "value")
    metrics_df = combined_df.groupBy("file_path").agg(
        F.count("*").alias("rows_loaded"), F.sum("value").alias("control_sum")
    )
    ledger_df = (
        FileLedger(spark, silver_dir)
        .latest()
        .select("file_path", "family", "run_no", "times_handled", "status")
    )
    return ledger_df.join(metrics_df, "file_path", "left").fillna(0)


def _delete_stale_rows(dataset: Dataset, stale: DataFrame) -> None:
    """Delete rows loaded from the paths in ``stale``. If partitioned, rewrite only the affected years."""
    if stale.isEmpty():
        return
    existing_df = dataset.read(with_origin=True)
    is_stale = F.col(ORIGIN_COLUMN) == F.col("_stale_path")
    stale = stale.select(F.col("file_path").alias("_stale_path"))
    retained_df = existing_df.join(stale, is_stale, "left_anti")
    if not dataset.partition_by:
        dataset.replace(retained_df)
        return
    affected_years = [
        year
        for (year,) in existing_df.join(stale, is_stale, "left_semi")
        .select("data_year")
        .distinct()
        .collect()
    ]
    partition_filter = reduce(
        lambda acc, year: acc | F.col("data_year").eqNullSafe(year),
        affected_years,
        F.lit(False),
    )
    dataset.replace_partitions(
        retained_df.filter(partition_filter), emptied=affected_years
    )
