"""A merge-on-read table with one current row per key, maintained by streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltatlas.operators.keyed import get_max_row_per_key
from voltatlas.storage.datasets import Dataset

_BATCH_COLUMN = "batch_no"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends each batch and deduplicates on read, keeping the latest row per key by ``newest_by``.

    By default the last write wins. Append cost scales with batch size rather than table size.
    Every ``compact_after`` batches, compaction drops superseded rows to keep reads cheap.
    """

    dataset: Dataset
    keys: Sequence[str]
    newest_by: Sequence[str] = (_BATCH_COLUMN,)
    compact_after: int = 20

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch containing one row per new or changed key. Replaying a batch is idempotent."""
        if batch_id == self.dataset.last_batch():
            # A replayed batch must still be consumed for the state store to be updated.
            updates_df.write.format("noop").mode("append").save()
        self.dataset.append(
            updates_df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("bigint")),
            batch_id,
        )
        if batch_id and batch_id % self.compact_after == 0:
            self.dataset.replace(self._newest())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest().drop(_BATCH_COLUMN)

    def _newest(self) -> DataFrame:
        return get_max_row_per_key(self.dataset.read(), self.keys, self.newest_by)
