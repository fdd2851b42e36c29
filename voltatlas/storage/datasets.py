"""Versioned Parquet datasets with atomic writes.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, each write goes to a
new ``dataset_version=<n>`` subfolder and is committed by a manifest that lists the active folders.
Readers use the latest committed manifest, so a failed write has no visible effect and a job can read the
dataset it overwrites. Concurrent writers are not supported. Superseded folders are not deleted.
"""

import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltatlas.storage import files

VERSION_COLUMN = "dataset_version"
# Lineage column that records each row's source. Excluded from default reads and published tables.
ORIGIN_COLUMN = "_origin"

_MANIFEST_FILE = "_contents.json"
# Compaction threshold: merge appended folders once this many have the same batch count.
_MERGED_AT_ONCE = 8

# Latest version this process saw of each dataset, with a timestamp, so streams avoid listing every version.
# Entries have a TTL because newer versions may have been written and expired in the meantime.
_version_cache: dict[str, tuple[int, float]] = {}
_VERSION_CACHE_TTL_SECONDS = 600


class MissingTableError(FileNotFoundError):
    """Raised when a job's input has not been produced yet."""


@dataclass(frozen=True)
class Manifest:
    """Snapshot metadata for a dataset as of ``version``.

    ``parts`` maps each active folder, relative to the dataset, to the number of appended batches it holds.
    ``last_batch`` is the most recent batch ID supplied by a writer, used to track its progress.
    """

    version: int = 0
    schema: StructType = field(default_factory=StructType)
    parts: dict[str, int] = field(default_factory=dict)
    last_batch: int | str | None = None

    def merged_schema(self, df: DataFrame) -> StructType:
        """Return the schema extended with any new columns in ``df``."""
        existing_names = {name.lower() for name in self.schema.names}
        return StructType(
            [
                *self.schema,
                *(
                    column
                    for column in df.schema
                    if column.name.lower() not in existing_names
                ),
            ]
        )


@contextmanager
def all_or_nothing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a commit marker for datasets directly in ``folder``. Writes using it commit atomically on success."""
    commit_marker = f"_seals/{uuid.uuid4().hex}"
    yield commit_marker
    files.write_json(spark, f"{folder}/{commit_marker}", {})


@dataclass(frozen=True)
class Dataset:
    """A Parquet dataset at ``path``, with an optional single partition column and commit marker (``seal``)."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    seal: str | None = None

    def replace(self, df: DataFrame, batch: int | str | None = None) -> DataFrame:
        """Overwrite the dataset with ``df`` and read it back. ``batch`` defaults to the previous batch ID."""
        if batch is None:
            batch = self.last_batch()
        return self._scan(self._write(df, Manifest(last_batch=batch)))

    def append(self, df: DataFrame, batch: int | str) -> None:
        """Append ``df``, merging schemas by column name. Skip the write if ``batch`` replays the last batch.

        Small folders are merged using tiered compaction, so both the folder count and the number of times
        a row is rewritten grow logarithmically with the number of batches.
        """
        manifest = self.contents() or Manifest()
        if batch == manifest.last_batch:
            return
        manifest, tier_size = (
            self._write(df, replace(manifest, last_batch=batch), batches=1),
            1,
        )
        while (
            len(
                tier_parts := [
                    part for part, count in manifest.parts.items() if count == tier_size
                ]
            )
            >= _MERGED_AT_ONCE
        ):
            merged_df = self._scan(
                replace(manifest, parts=dict.fromkeys(tier_parts)), with_origin=True
            )
            other_parts = {
                part: count
                for part, count in manifest.parts.items()
                if count != tier_size
            }
            tier_size *= _MERGED_AT_ONCE
            manifest = self._write(
                merged_df, replace(manifest, parts=other_parts), tier_size
            )

    def replace_partitions(
        self, df: DataFrame, emptied: Iterable[int | None] = ()
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and clear any others whose values are in ``emptied``.

        Files in all remaining partitions are untouched. Returns the full dataset, read back from storage.
        """
        previous_manifest = self._required_contents()
        version = self._store(df)
        written_parts = self.partitions([_format_version_folder(version)])
        values = (
            "__HIVE_DEFAULT_PARTITION__" if value is None else value
            for value in emptied
        )
        replaced_specs = {part.split("/")[1] for part in written_parts} | {
            f"{self.partition_by[0]}={value}" for value in values
        }
        retained_parts = [
            part
            for part in self.partitions(previous_manifest.parts)
            if part.split("/")[1] not in replaced_specs
        ]
        parts = dict.fromkeys([*retained_parts, _format_version_folder(version)], 0)
        return self._scan(
            self._commit(
                Manifest(
                    version,
                    previous_manifest.merged_schema(df),
                    parts,
                    previous_manifest.last_batch,
                )
            )
        )

    def consolidate(self) -> Manifest:
        """Compact the dataset, if needed, to one folder per partition, or a single folder if unpartitioned."""
        parts = self._required_contents().parts
        specs = [
            part.partition("/")[2]
            for part in (self.partitions(parts) if self.partition_by else parts)
        ]
        if len(set(specs)) < len(specs):
            self.replace(self.read(with_origin=True))
        return self._required_contents()

    def read(self, with_origin: bool = False) -> DataFrame:
        """Read the current snapshot. ``with_origin`` includes `ORIGIN_COLUMN` if it was stored."""
        return self._scan(self._required_contents(), with_origin)

    def exists(self) -> bool:
        """Return whether the dataset has a committed version."""
        return self.contents() is not None

    def last_batch(self) -> int | str | None:
        """Return the most recently committed batch ID, if any."""
        return (self.contents() or Manifest()).last_batch

    def contents(self) -> Manifest | None:
        """Return the latest committed manifest, if any."""
        for version in range(self._last_version(), 0, -1):
            path = f"{self.path}/{_format_version_folder(version)}/{_MANIFEST_FILE}"
            if files.exists(self.spark, path) and self._is_sealed(
                (metadata := files.read_json(self.spark, path))["seal"]
            ):
                return Manifest(
                    version,
                    StructType.fromJson(metadata["schema"]),
                    metadata["parts"],
                    metadata["last_batch"],
                )
        return None

    def partitions(self, parts: Iterable[str]) -> list[str]:
        """Expand ``parts`` into individual partition folders."""
        return [
            folder
            for part in parts
            for folder in (
                [part]
                if "/" in part
                else files.list_subfolders(self.spark, self.path, part)
            )
        ]

    def folders(self) -> list[str]:
        """List the plain Parquet folders in the current snapshot."""
        return [f"{self.path}/{part}" for part in self._required_contents().parts]

    def superseded_folders(self) -> list[str]:
        """List folders from superseded and failed writes, for a retention job to expire some time after publishing."""
        manifest = self._required_contents()
        active_folders = {part.partition("/")[0] for part in manifest.parts}
        older_versions = (
            n
            for n in files.numbered_entries(self.spark, self.path, VERSION_COLUMN)
            if n < manifest.version
        )
        return [
            f"{self.path}/{part}"
            for part in map(_format_version_folder, older_versions)
            if part not in active_folders
        ]

    def _write(
        self, df: DataFrame, base_manifest: Manifest, batches: int = 0
    ) -> Manifest:
        version = self._store(df)
        parts = base_manifest.parts | {_format_version_folder(version): batches}
        return self._commit(
            Manifest(
                version,
                base_manifest.merged_schema(df),
                parts,
                base_manifest.last_batch,
            )
        )

    def _store(self, df: DataFrame) -> int:
        version = self._last_version() + 1
        df.write.parquet(
            f"{self.path}/{_format_version_folder(version)}",
            partitionBy=list(self.partition_by) or None,
        )
        return version

    def _commit(self, manifest: Manifest) -> Manifest:
        metadata = vars(manifest) | {
            "schema": manifest.schema.jsonValue(),
            "seal": self.seal,
        }
        files.write_json(
            self.spark,
            f"{self.path}/{_format_version_folder(manifest.version)}/{_MANIFEST_FILE}",
            metadata,
        )
        return manifest

    def _is_sealed(self, seal: str | None) -> bool:
        return seal in (None, self.seal) or files.exists(
            self.spark, f"{self.path.rpartition('/')[0]}/{seal}"
        )

    def _scan(self, manifest: Manifest, with_origin: bool = False) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*manifest.schema]).add(VERSION_COLUMN, "integer")
        )
        df = reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{part}" for part in manifest.parts)
        )
        return (
            df.drop(VERSION_COLUMN)
            if with_origin
            else df.drop(VERSION_COLUMN, ORIGIN_COLUMN)
        )

    def _required_contents(self) -> Manifest:
        manifest = self.contents()
        if manifest is None:
            raise MissingTableError(f"Nothing has been written to {self.path} yet.")
        return manifest

    def _last_version(self) -> int:
        version, cached_at = _version_cache.get(self.path, (0, 0))
        if time.time() - cached_at > _VERSION_CACHE_TTL_SECONDS or not files.exists(
            self.spark, f"{self.path}/{_format_version_folder(version)}"
        ):
            version = max(
                files.numbered_entries(self.spark, self.path, VERSION_COLUMN), default=0
            )
        while version and files.exists(
            self.spark, f"{self.path}/{_format_version_folder(version + 1)}"
        ):
            version += 1
        _version_cache[self.path] = version, time.time()
        return version


def _format_version_folder(version: int) -> str:
    return f"{VERSION_COLUMN}={version}"
