"""Read the landing zone, from a directory tree or a table, as one row per file.

A landing location is either the root of a directory tree or a directory containing the ``landing_files``
table, which stores one file per row. The table is faster for many millions of small workbooks.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.sources.tables import get_parquet_path, read_table
from voltatlas.sources.trees import list_tree, with_content
from voltatlas.storage import files

LANDING_TABLE = "landing_files"
WORKBOOK_SUFFIX = ".xlsx"


@dataclass(frozen=True)
class WorkbookFamily:
    """A workbook type, defined by its landing folder, header row and required column count."""

    name: str
    folder: str
    header_row: int
    columns_needed: int


REGISTRATIONS = WorkbookFamily(
    "registrations", "States/", header_row=4, columns_needed=39
)
STATIONS = WorkbookFamily(
    "stations", "Charging_stations/", header_row=1, columns_needed=15
)
FAMILIES = (REGISTRATIONS, STATIONS)


def get_family_attribute(
    attribute: str, families: Iterable[WorkbookFamily] = FAMILIES
) -> Column:
    """Return ``attribute`` of the family matching ``file_path``, or null if none matches."""
    path = F.col("file_path")
    return F.coalesce(
        *[
            F.when(path.startswith(family.folder), getattr(family, attribute))
            for family in families
        ]
    )


def is_workbook() -> Column:
    """Check whether ``file_path`` has the workbook extension (case-sensitive)."""
    return F.col("file_path").endswith(WORKBOOK_SUFFIX)


def is_selected(families: Iterable[WorkbookFamily] = FAMILIES) -> Column:
    """Check whether ``file_path`` is a workbook belonging to one of ``families``."""
    return is_workbook() & get_family_attribute("name", families).isNotNull()


def is_landing_table(spark: SparkSession, landing: str) -> bool:
    """Check whether the landing zone is stored as a table rather than a directory tree."""
    return files.exists(spark, get_parquet_path(landing, LANDING_TABLE))


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Return ``file_path`` (relative), ``modified_at``, ``file_bytes`` and ``size_bytes`` for each landed file."""
    if is_landing_table(spark, landing):
        landed_df = read_table(spark, landing, LANDING_TABLE)
        return landed_df.withColumn(
            "size_bytes", F.octet_length("file_bytes").cast("bigint")
        )
    return with_content(list_tree(spark, landing), landing)
