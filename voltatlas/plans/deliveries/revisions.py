"""Load revised registration data into the store and track its revision history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.concurrency import run_concurrently
from voltatlas.domain import OFFICE_YEAR_KEY, SNAPSHOT_YEAR
from voltatlas.operators.keyed import (
    get_max_row_per_key,
    upsert_by_key,
    with_upsert_outcome,
)
from voltatlas.operators.ordered import Lead, Lag, RowNumber, apply_window_functions
from voltatlas.operators.sizing import materialize_if_large
from voltatlas.plans.deliveries.registrations import (
    DELIVERY_ORDER,
    read_sheet_lines,
    read_usable_sheets,
    read_wide_rows,
)
from voltatlas.plans.silver.classes import WideLayout, class_columns, store_column_name
from voltatlas.plans.silver.cleaning import (
    EV_CLASSES,
    REGISTRATION_COLUMNS,
    parse_registration_cells,
)
from voltatlas.plans.silver.tables import SILVER_REGISTRATIONS
from voltatlas.sources.tables import read_table_with_merged_schema
from voltatlas.storage.catalog import is_published_from, publish
from voltatlas.storage.datasets import Dataset
from voltatlas.storage.scratch import new_scratch_path

METRIC_COLUMNS = (*EV_CLASSES, "total_sales")
HAS_COMPLETE_KEY = " AND ".join(f"{name} IS NOT NULL" for name in OFFICE_YEAR_KEY)


def build_store_layout(
    sheets: DataFrame, store: DataFrame, *extra_columns: str
) -> WideLayout:
    """Build a wide layout with ``extra_columns``, the columns of ``store`` and one column per new class."""
    existing_classes = set(class_columns(store))
    fields = [
        *extra_columns,
        *(name for name in REGISTRATION_COLUMNS if name in store.columns),
    ]
    return WideLayout.covering(
        sheets,
        fields,
        lambda name: name if name in existing_classes else store_column_name(name),
    )


def registration_year_reload(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """Reload one year of the partitioned store from the latest sheet for each file path.

    The store in ``store_dir`` is initialised from the ``registrations`` table if it doesn't exist yet. Other
    years' partitions are untouched, and nothing changes if no rows were delivered for the year. Any table
    published from the store is republished. Returns the store's totals per year and state.
    """
    store_dir = store_dir or new_scratch_path(spark, "store")
    store = SILVER_REGISTRATIONS.dataset(spark, store_dir)
    existing = (
        store.read()
        if store.exists()
        else store.replace(
            read_table_with_merged_schema(spark, data_dir, "registrations")
        )
    )
    sheets = read_usable_sheets(spark, data_dir).filter(F.col("data_year") == year)
    latest_sheets = materialize_if_large(
        get_max_row_per_key(sheets, ["file_path"], ["exported_at", "sheet_id"])
    )
    incoming = read_wide_rows(
        spark, data_dir, latest_sheets, build_store_layout(latest_sheets, existing)
    )
    reloaded = store.replace_partitions(incoming)
    if is_published_from(spark, store_dir, SILVER_REGISTRATIONS):
        publish(spark, store_dir, [SILVER_REGISTRATIONS])
    sums = [F.sum(name).alias(name) for name in ("total_sales", *EV_CLASSES)]
    return reloaded.groupBy("data_year", "state").agg(
        F.count("*").alias("row_count"), *sums
    )


def registration_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    received_before: datetime | None = None,
) -> DataFrame:
    """Upsert revised registrations into the store, keeping the latest delivery per office and year.

    The store in ``store_dir`` is initialised from the ``registrations`` table if it doesn't exist yet.
    Incoming rows with an incomplete key are quarantined in ``registrations_without_key``.
    """
    store_dir = store_dir or new_scratch_path(spark, "store")
    store = SILVER_REGISTRATIONS.dataset(spark, store_dir)
    existing = (
        store.read(with_origin=True)
        if store.exists()
        else read_table_with_merged_schema(spark, data_dir, "registrations")
    )
    sheets = read_usable_sheets(spark, data_dir, received_before)

    def upsert_revisions() -> DataFrame:
        incoming = read_wide_rows(
            spark,
            data_dir,
            sheets,
            build_store_layout(sheets, existing, *DELIVERY_ORDER),
        )
        latest_rows = get_max_row_per_key(
            incoming.filter(HAS_COMPLETE_KEY), OFFICE_YEAR_KEY, DELIVERY_ORDER
        )
        merged, outcomes = upsert_by_key(
            existing, latest_rows.drop(*DELIVERY_ORDER), OFFICE_YEAR_KEY
        )
        return with_upsert_outcome(
            store.replace(merged).select(
                *OFFICE_YEAR_KEY, *METRIC_COLUMNS, "source_file"
            ),
            outcomes,
        )

    def quarantine_incomplete_keys() -> None:
        # Split the predicate so that each condition filters one side of the join before any shuffle.
        untagged_sheets = materialize_if_large(
            sheets.filter("state IS NULL OR data_year IS NULL")
        )
        lines, untagged_lines = (
            parse_registration_cells(read_sheet_lines(spark, data_dir, df))
            for df in (sheets, untagged_sheets)
        )
        incomplete_key_rows = lines.filter("district IS NULL").union(
            untagged_lines.filter("district IS NOT NULL")
        )
        rejected_df = incomplete_key_rows.select(
            "sheet_id", "row_no", "file_path", *OFFICE_YEAR_KEY, "cells"
        )
        Dataset(spark, f"{store_dir}/registrations_without_key").replace(rejected_df)

    report, _ = run_concurrently(spark, upsert_revisions, quarantine_incomplete_keys)
    return report


def registration_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each office's yearly metrics, with a validity period per version.

    Versions are ordered by export time, so late-arriving sheets are sequenced correctly.
    """
    parsed = parse_registration_cells(read_sheet_lines(spark, data_dir)).filter(
        HAS_COMPLETE_KEY
    )
    deliveries = parsed.select(
        *OFFICE_YEAR_KEY, *DELIVERY_ORDER, F.struct(*METRIC_COLUMNS).alias("figures")
    )
    exports = materialize_if_large(
        get_max_row_per_key(
            deliveries, [*OFFICE_YEAR_KEY, "exported_at"], ["sheet_id", "row_no"]
        )
    )
    with_previous = apply_window_functions(
        exports, OFFICE_YEAR_KEY, ["exported_at"], earlier=Lag("figures")
    )
    changes = materialize_if_large(
        with_previous.filter("figures IS DISTINCT FROM earlier")
    )
    versions = apply_window_functions(
        changes,
        OFFICE_YEAR_KEY,
        ["exported_at"],
        version_no=RowNumber(),
        valid_to=Lead("exported_at"),
    )
    return versions.selectExpr(
        *OFFICE_YEAR_KEY,
        "CAST(version_no AS INT)",
        "figures.*",
        "exported_at AS valid_from",
        "valid_to",
    )
