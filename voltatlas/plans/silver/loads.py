"""Full loads of both workbook families, and the derived station totals."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.concurrency import run_concurrently
from voltatlas.domain import STATION_CITY_KEY
from voltatlas.operators.sizing import coalesce_for_write
from voltatlas.plans.bronze.workbooks import open_workbooks
from voltatlas.plans.silver import cleaning
from voltatlas.plans.silver.classes import WideLayout
from voltatlas.plans.silver.ledger import FileLedger
from voltatlas.plans.silver.tables import (
    FAMILY_TABLES,
    SILVER_STATION_TOTALS,
    SILVER_STATIONS,
)
from voltatlas.sources.landing import (
    FAMILIES,
    REGISTRATIONS,
    STATIONS,
    WorkbookFamily,
    read_landing,
)
from voltatlas.sources.tables import read_table
from voltatlas.storage.datasets import ORIGIN_COLUMN, all_or_nothing
from voltatlas.storage.scratch import new_scratch_path, staged


@dataclass(frozen=True)
class WorkbookBatch:
    """A batch of parsed workbooks from which silver rows and ledger entries are derived."""

    records: DataFrame

    def typed_rows(self, family: WorkbookFamily) -> DataFrame:
        """Return one family's silver rows, with the source file path in `ORIGIN_COLUMN`.

        Registrations have one column per vehicle class.
        """
        valid_df = self.records.filter(
            F.isnull("reason") & (F.col("family") == family.name)
        )
        sheets_df = valid_df.withColumn(ORIGIN_COLUMN, F.col("file_path"))
        if family == REGISTRATIONS:
            sheets_df = cleaning.with_sheet_metadata(sheets_df)
            layout = WideLayout.covering(
                sheets_df, (*cleaning.REGISTRATION_COLUMNS, ORIGIN_COLUMN)
            )
            raw_df = layout.locate(sheets_df).select("*", F.inline("lines"))
            return coalesce_for_write(
                layout.widen(cleaning.parse_registration_cells(raw_df))
            )
        cell_exprs = [
            f"get(cells, {index}) AS {name}"
            for index, name in enumerate(cleaning.STATION_SHEET_COLUMNS)
        ]
        raw_df = sheets_df.select(ORIGIN_COLUMN, F.inline("lines")).selectExpr(
            ORIGIN_COLUMN, *cell_exprs
        )
        return coalesce_for_write(cleaning.cast_station_columns(raw_df, ORIGIN_COLUMN))

    def ledger_entries(self, run_no: int) -> DataFrame:
        """Return one ledger entry per file, with its load status, row count and any skip reason."""
        grouped_by_file = self.records.groupBy(
            "file_path", "family", "reason", "error", "digest"
        )
        return grouped_by_file.agg(
            F.sum(F.size("lines")).alias("rows_loaded")
        ).selectExpr(
            "file_path",
            "family",
            f"{run_no} AS run_no",
            "if(reason IS NULL, 'loaded', 'skipped') AS status",
            "rows_loaded",
            "reason",
            "error",
            "digest",
        )


@contextmanager
def parsed_workbooks(
    landed: DataFrame, families: Sequence[WorkbookFamily] = FAMILIES
) -> Iterator[WorkbookBatch]:
    """Parse the ``landed`` workbooks of ``families`` once and yield a batch valid until the context exits."""

    def should_load(line: Column) -> Column:
        is_data_row = (
            F.col("family") != REGISTRATIONS.name
        ) | cleaning.is_registration_line(line["cells"])
        return F.isnull("reason") & is_data_row

    with staged(
        open_workbooks(landed, families).withColumn(
            "lines", F.filter("lines", should_load)
        )
    ) as records_df:
        yield WorkbookBatch(records_df)


def run_full_load(
    landed: DataFrame, silver_dir: str, *families: WorkbookFamily
) -> list[DataFrame]:
    """Atomically overwrite the datasets and ledger entries of ``families`` and return each family's rows."""
    spark = landed.sparkSession

    def overwrite_family(family: WorkbookFamily) -> DataFrame:
        return (
            FAMILY_TABLES[family]
            .dataset(spark, silver_dir, transaction)
            .replace(batch.typed_rows(family))
        )

    with parsed_workbooks(landed, families) as batch, all_or_nothing(
        spark, silver_dir
    ) as transaction:
        ledger = FileLedger(spark, silver_dir, transaction)
        run_no = ledger.last_run_no() + 1
        write_ledger = partial(
            ledger.restart, batch.ledger_entries(run_no), families, run_no
        )
        _, *silver_dfs = run_concurrently(
            spark,
            write_ledger,
            *[partial(overwrite_family, family) for family in families],
        )
    return silver_dfs


def compute_city_totals(stations_df: DataFrame) -> DataFrame:
    """Count listed chargers and sum their charging points per city. Also supports streaming DataFrames."""
    return stations_df.groupBy(*STATION_CITY_KEY).agg(
        F.count("*").alias("total_charging_stations_built"),
        F.sum("total_connector").alias("sum_total_conn"),
    )


def read_cached_city_totals(spark: SparkSession, silver_dir: str) -> DataFrame | None:
    """Return the stored `compute_city_totals` result, or None if it is missing or the stations have changed."""
    totals, stations = (
        table.dataset(spark, silver_dir)
        for table in (SILVER_STATION_TOTALS, SILVER_STATIONS)
    )
    return (
        totals.read()
        if (snapshot := stations.contents()) and snapshot.version == totals.last_batch()
        else None
    )


def update_city_totals(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Return the cached city totals, recomputing and storing them if they are missing or stale."""
    totals, stations = (
        table.dataset(spark, silver_dir)
        for table in (SILVER_STATION_TOTALS, SILVER_STATIONS)
    )
    if (cached_df := read_cached_city_totals(spark, silver_dir)) is not None:
        return cached_df
    return totals.replace(
        compute_city_totals(stations.read()), batch=stations.contents().version
    )


def silver_registrations_load(
    spark: SparkSession, landing: str, silver_dir: str | None = None
) -> DataFrame:
    """Load all registration workbooks into one typed dataset, partitioned by year.

    The dataset has a column for every vehicle class; the returned DataFrame omits the non-EV classes.
    Invalid files are recorded in the ledger and skipped without failing the load.
    """
    silver_dir = silver_dir or new_scratch_path(spark, "silver")
    (registrations_df,) = run_full_load(
        read_landing(spark, landing), silver_dir, REGISTRATIONS
    )
    return registrations_df.select(*cleaning.REGISTRATION_COLUMNS)


def silver_stations_load(
    spark: SparkSession, landing: str, silver_dir: str | None = None
) -> DataFrame:
    """Load all charging-station workbooks into one typed dataset.

    Invalid files are recorded in the ledger and skipped without failing the load.
    """
    silver_dir = silver_dir or new_scratch_path(spark, "silver")
    (stations_df,) = run_full_load(read_landing(spark, landing), silver_dir, STATIONS)
    return stations_df


def silver_station_city_totals(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Count stations and charging points per city and store the aggregate."""
    if silver_dir == data_dir and SILVER_STATIONS.dataset(spark, silver_dir).exists():
        return update_city_totals(spark, silver_dir)
    totals = SILVER_STATION_TOTALS.dataset(
        spark, silver_dir or new_scratch_path(spark, "silver")
    )
    # Use the source path as the batch ID so these are never mistaken for totals of the stations in silver_dir.
    return totals.replace(
        compute_city_totals(read_table(spark, data_dir, "stations")), batch=data_dir
    )
