"""Streaming ingestion of registration workbooks and revised sheet rows."""

from pyspark.sql import DataFrame, SparkSession

from voltatlas.domain import OFFICE_YEAR_KEY
from voltatlas.operators.keyed import get_max_row_per_key
from voltatlas.plans.deliveries.registrations import (
    DELIVERY_ORDER,
    read_usable_sheets,
    join_sheet_lines,
)
from voltatlas.plans.deliveries.revisions import METRIC_COLUMNS, HAS_COMPLETE_KEY
from voltatlas.plans.silver.cleaning import (
    REGISTRATION_COLUMNS,
    parse_registration_cells,
)
from voltatlas.plans.silver.incremental import append_workbooks
from voltatlas.plans.silver.ledger import FileLedger
from voltatlas.plans.silver.tables import SILVER_REGISTRATIONS
from voltatlas.sources.landing import REGISTRATIONS
from voltatlas.storage.datasets import Dataset, all_or_nothing
from voltatlas.storage.scratch import new_scratch_path
from voltatlas.streaming.current import MergeOnReadTable
from voltatlas.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    run_landing_stream,
    run_stream,
    stream_table,
)


def stream_landing_registrations(
    spark: SparkSession,
    landing: str,
    silver_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load each incoming registration workbook into silver exactly once and return the dataset.

    The ledger records every file, including the reason for any that are skipped. The stream tracks files
    through its checkpoint, so batch jobs must not load the same workbooks into ``silver_dir``.
    """
    silver_dir = silver_dir or new_scratch_path(spark, "stream")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with all_or_nothing(spark, silver_dir) as commit_marker:
            # A batch is replayed if the stream failed just after writing it, and other jobs may have run since.
            batch_log = Dataset(
                spark, f"{silver_dir}/stream_batches", seal=commit_marker
            )
            if batch_id != batch_log.last_batch():
                ledger = FileLedger(spark, silver_dir, commit_marker)
                run_no = ledger.last_run_no() + 1
                append_workbooks(batch_df, ledger, run_no, [REGISTRATIONS])
                batch_log.append(
                    spark.sql(f"SELECT {batch_id}L AS batch_no, {run_no} AS run_no"),
                    batch_id,
                )

    run_landing_stream(
        spark, landing, load_batch, f"{silver_dir}/checkpoints/registrations", pace
    )
    return (
        SILVER_REGISTRATIONS.dataset(spark, silver_dir)
        .read()
        .select(*REGISTRATION_COLUMNS)
    )


def stream_registration_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest metrics per office and year as revised and late rows arrive.

    Rows are ranked by export time, so a late-arriving older sheet never overwrites newer data. A sheet must
    be in ``registration_sheets`` before its rows arrive.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    table = MergeOnReadTable(
        Dataset(spark, f"{output_dir}/latest_registrations"),
        OFFICE_YEAR_KEY,
        DELIVERY_ORDER,
    )

    # The target table is the only state. Joining per micro-batch lets a very large sheet be split across
    # tasks and picks up sheets that arrived after the stream started.
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        typed_df = parse_registration_cells(
            join_sheet_lines(
                batch_df, read_usable_sheets(batch_df.sparkSession, data_dir)
            )
        )
        valid_df = typed_df.filter(HAS_COMPLETE_KEY).select(
            *OFFICE_YEAR_KEY, *METRIC_COLUMNS, *DELIVERY_ORDER
        )
        table.upsert(
            get_max_row_per_key(valid_df, OFFICE_YEAR_KEY, DELIVERY_ORDER), batch_id
        )

    stream_df = stream_table(spark, data_dir, "registration_rows", pace)
    run_stream(
        stream_df, upsert_batch, f"{output_dir}/checkpoints/latest_registrations", pace
    )
    return table.read().select(
        *OFFICE_YEAR_KEY, *METRIC_COLUMNS, "sheet_id", "exported_at"
    )
