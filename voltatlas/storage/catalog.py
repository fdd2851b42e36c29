"""Publish datasets as catalog tables and compute control totals for them."""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltatlas.storage import files
from voltatlas.storage.datasets import ORIGIN_COLUMN, Dataset, MissingTableError

_DATASET_PROPERTY = "voltatlas.dataset"
_RELEASE = "release"


@dataclass(frozen=True)
class Table:
    """A published table: its catalog name, dataset folder and the column summed for control totals.

    If ``hides_partitions`` is set, the partition column only affects file layout and is not in the table schema.
    """

    name: str
    folder: str
    control_column: str
    partition_by: tuple[str, ...] = ()
    hides_partitions: bool = False

    def dataset(
        self, spark: SparkSession, layer_dir: str, commit_marker: str | None = None
    ) -> Dataset:
        """Return the table's underlying dataset in ``layer_dir``."""
        return Dataset(
            spark, f"{layer_dir}/{self.folder}", self.partition_by, commit_marker
        )


def publish(spark: SparkSession, layer_dir: str, tables: Iterable[Table]) -> None:
    """Create or replace ``tables`` in the current database from their datasets in ``layer_dir``.

    The tables are external and point at the datasets' files, so publishing copies no data and dropping
    a previous table deletes none. On failure, all previous tables are restored. The table definitions
    are saved as a release in ``layer_dir`` for use by `register`.
    """
    definitions = {
        table.name: _build_table_definition(table, table.dataset(spark, layer_dir))
        for table in tables
    }
    release_number, published = _read_latest_release(spark, layer_dir)
    with _swap_tables_with_rollback(spark, layer_dir, definitions):
        files.write_json(
            spark,
            f"{layer_dir}/_published/{_RELEASE}={release_number + 1}",
            published | definitions,
        )


def register(spark: SparkSession, layer_dir: str, tables: Sequence[Table]) -> None:
    """Register ``tables`` in this session's catalog exactly as last published, without writing any files."""
    _, published = _read_latest_release(spark, layer_dir)
    for table in tables:
        if table.name not in published:
            raise MissingTableError(
                f"The table {table.name} has never been published from {layer_dir}."
            )
        for part in published[table.name]["parts"]:
            if not files.exists(spark, folder := f"{layer_dir}/{table.folder}/{part}"):
                raise MissingTableError(
                    f"The table {table.name} has lost its folder {folder}."
                )
    with _swap_tables_with_rollback(
        spark, layer_dir, {table.name: published[table.name] for table in tables}
    ):
        pass


def is_published_from(spark: SparkSession, layer_dir: str, table: Table) -> bool:
    """Return whether ``table`` exists in the catalog and points to the dataset in ``layer_dir``."""
    if not spark.catalog.tableExists(table.name):
        return False
    properties = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {table.name} AS JSON").first()[0]
    ).get("table_properties", {})
    return properties.get(_DATASET_PROPERTY) == files.qualify_path(
        spark, f"{layer_dir}/{table.folder}"
    )


def compute_control_totals(
    spark: SparkSession, table: Table, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``table_name``, the ``group_by`` columns, ``row_count``, ``column_count`` and ``control_sum``."""
    df = spark.table(table.name)
    totals_df = df.groupBy(*group_by).agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.zeroifnull(F.sum(table.control_column)).alias("control_sum"),
    )
    return totals_df.select(F.lit(table.name).alias("table_name"), "*")


def build_control_report(spark: SparkSession, tables: Iterable[Table]) -> DataFrame:
    """Return one row of `compute_control_totals` output per table."""
    return reduce(
        DataFrame.unionByName,
        (compute_control_totals(spark, table) for table in tables),
    )


def build_partition_report(spark: SparkSession, tables: Iterable[Table]) -> DataFrame:
    """Return ``row_count`` and ``control_sum`` per partition, or per table for unpartitioned tables."""
    totals_dfs = (
        compute_control_totals(spark, table, table.partition_by).drop("column_count")
        for table in tables
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), totals_dfs
    )


def _build_table_definition(table: Table, dataset: Dataset) -> dict:
    # A table or partition has a single location, so compact incrementally loaded batches first.
    manifest = dataset.consolidate()
    hidden_columns = (
        ORIGIN_COLUMN,
        *(table.partition_by if table.hides_partitions else ()),
    )
    return {
        "folder": table.folder,
        "columns": StructType(
            [
                column
                for column in manifest.schema.toNullable()
                if column.name not in hidden_columns
            ]
        ).toDDL(),
        "partition_by": [
            name for name in table.partition_by if name not in hidden_columns
        ],
        "parts": (table.partition_by and dataset.partitions(manifest.parts))
        or [*manifest.parts][-1:],
    }


def _read_latest_release(
    spark: SparkSession, layer_dir: str
) -> tuple[int, dict[str, dict]]:
    release_number = max(
        files.numbered_entries(spark, f"{layer_dir}/_published", _RELEASE), default=0
    )
    return release_number, (
        files.read_json(spark, f"{layer_dir}/_published/{_RELEASE}={release_number}")
        if release_number
        else {}
    )


@contextmanager
def _swap_tables_with_rollback(
    spark: SparkSession, layer_dir: str, definitions: dict[str, dict]
) -> Iterator[None]:
    """Swap in new tables, keeping the old ones as backups until the block exits and restoring them on failure."""
    suffix = uuid.uuid4().hex[:12]

    def rename_table(old_name: str, new_name: str) -> None:
        spark.sql(f"ALTER TABLE {old_name} RENAME TO {new_name}")
        rollback.callback(spark.sql, f"ALTER TABLE {new_name} RENAME TO {old_name}")

    existing_tables = [name for name in definitions if spark.catalog.tableExists(name)]
    with ExitStack() as rollback:
        for name, definition in definitions.items():
            rollback.callback(spark.sql, f"DROP TABLE IF EXISTS {name}_draft_{suffix}")
            _create_external_table(
                spark, f"{name}_draft_{suffix}", layer_dir, **definition
            )
        for name in definitions:
            if name in existing_tables:
                rename_table(name, f"{name}_earlier_{suffix}")
            rename_table(f"{name}_draft_{suffix}", name)
        yield
        rollback.pop_all()
    for name in existing_tables:
        spark.sql(f"DROP TABLE {name}_earlier_{suffix}")


def _create_external_table(
    spark: SparkSession,
    name: str,
    layer_dir: str,
    folder: str,
    columns: str,
    partition_by: list[str],
    parts: list[str],
) -> None:
    dataset_path = (
        files.qualify_path(spark, f"{layer_dir}/{folder}")
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    statement = f"CREATE TABLE {name} ({columns}) USING parquet TBLPROPERTIES ('{_DATASET_PROPERTY}' = '{dataset_path}')"
    if not partition_by:
        pattern = parts[0] if len(parts) == 1 else "{" + ",".join(parts) + "}"
        spark.sql(f"{statement} LOCATION '{dataset_path}/{pattern}'")
        return
    spark.sql(
        f"{statement} PARTITIONED BY ({partition_by[0]}) LOCATION '{dataset_path}/{parts[-1].partition('/')[0]}'"
    )
    specs = {
        part: part.partition("/")[2].replace("__HIVE_DEFAULT_PARTITION__", "NULL")
        for part in parts
    }
    if partition_clauses := [
        f"PARTITION ({spec}) LOCATION '{dataset_path}/{part}'"
        for part, spec in specs.items()
        if spec
    ]:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_clauses)}")
