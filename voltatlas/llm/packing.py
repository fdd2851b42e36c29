"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    expand_ranges,
)
from voltatlas.llm.corpus import select_id_and_text
from voltatlas.llm.ordering import uniform, with_exclusive_prefix_sum
from voltatlas.llm.packing_plan import Placement, plan_packing
from voltatlas.llm.tokens import Encoder
from voltatlas.storage.scratch import materialize

SEQUENCE_CAPACITY = 2048


def split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize and split documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A document within ``capacity`` yields one piece,
    which contains only the end token if the text is empty or null. A longer document is split into full
    pieces, with the remainder in the first piece. Rows are split independently, even if their ids are null
    or duplicated.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, doc_offsets in encoder.encode(batches):
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            row_idx = segment_ids(piece_counts)
            piece_idx = expand_ranges(0, piece_counts)
            piece_offsets = np.append(
                0,
                doc_offsets[row_idx + 1]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[row_idx],
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    num_groups: int = 512,
    small_fraction: float = 1 / 3,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` (consecutive from 0) and an ``offset`` within that sequence.

    Only ``doc_id``, ``piece`` and ``length`` are read. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten. Pieces of equal length are assigned in a deterministic
    pseudo-random order, and duplicate rows each get their own slot. Only the length histogram is collected to
    the driver. See `packing_plan` for ``num_groups`` and ``small_fraction``.
    """
    materialized = materialize(pieces.select("length", F.struct("*").alias("row")))
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in materialized.groupBy("length").count().collect():
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} can't be packed into sequences of {capacity}."
            )
        counts[length] = count
    plan = _create_placements_df(
        pieces.sparkSession, plan_packing(counts, num_groups, small_fraction)
    )

    ranked = with_exclusive_prefix_sum(
        materialized, "rank", F.lit(1), ["length"], uniform("row.doc_id", "row.piece")
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    assigned = ranked.join(F.broadcast(plan), "length").filter(
        relative_rank.between(0, F.col("sequences") * F.col("each") - 1)
    )
    # Assign round-robin so that adjacent ranks, such as duplicates of a document, go to different sequences.
    row = F.col("row").withField(
        "sequence_id", F.col("first_sequence") + relative_rank % F.col("sequences")
    )
    row = row.withField(
        "offset",
        F.col("offset") + F.floor(relative_rank / F.col("sequences")) * F.col("length"),
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", concatenated_ids, "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def _create_placements_df(
    spark: SparkSession, placements: list[Placement]
) -> DataFrame:
    """Build a DataFrame of placements, each with the rank of its first piece among pieces of the same length."""
    rows = np.array(sorted(placements), np.int64).reshape(-1, len(Placement._fields))
    plan = dict(zip(Placement._fields, rows.T, strict=True))
    rank_offsets = lengths_to_offsets(plan["sequences"] * plan["each"])[:-1]
    plan["first_rank"] = (
        rank_offsets - rank_offsets[np.searchsorted(plan["length"], plan["length"])]
    )
    return spark.createDataFrame(pa.table(plan))
