"""Near-duplicate document detection by Hamming distance between SimHash fingerprints."""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from voltatlas.llm.arrays import iter_text_chunks
from voltatlas.llm.corpus import join_selected_rows, select_id_and_text, row_key
from voltatlas.llm.hamming_search import SHARD_ROWS, find_close_pairs
from voltatlas.llm.salting import salted_join
from voltatlas.operators.components import connected_components
from voltatlas.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, `fingerprint` (as a signed integer) and ``component_id``.

    Fingerprints are connected when at most ``max_distance`` bits differ, and the search is exact.
    ``component_id`` is the smallest id in the connected component, including the row's own. Null and blank
    texts have fingerprint 0 and are matched like any other. Rows with null or duplicate ids are matched on
    their own text; a component whose ids are all null has a null ``component_id``.
    """
    fingerprinted = _compute_fingerprints(documents, shingle_words)
    representatives = materialize(
        _find_group_representatives(fingerprinted, max_distance, shard_rows)
    )
    grouped = salted_join(fingerprinted, representatives, "fingerprint")
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Keep one row with the smallest id from each of the `near_duplicate_groups`, preserving all columns."""
    representatives = _find_group_representatives(
        _compute_fingerprints(documents, shingle_words), max_distance, shard_rows
    )
    selected_keys = representatives.filter("fingerprint = leader.fingerprint").select(
        "leader.key"
    )
    return join_selected_rows(documents, row_key(), selected_keys).select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(
            xxh64_intdigest,
            map(b" ".join, zip(*shifted_words, strict=False)),
            repeat(_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(), "little"
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def add_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = chunk["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            fingerprints = np.array(
                [fingerprint(text, shingle_words) for text in texts], np.uint64
            )
            yield chunk.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints.view(np.int64))
            )

    keyed = select_id_and_text(documents).withColumn("key", row_key())
    return materialize(
        keyed.mapInArrow(
            add_fingerprints, keyed.drop("text").schema.add("fingerprint", "long")
        )
    )


def _find_group_representatives(
    fingerprinted: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group's first row. Fingerprints are deduplicated before the search."""
    first_row = F.min(F.struct("key", "fingerprint", "doc_id"))
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(first_row.alias("first"))
    )
    edges = materialize(
        find_close_pairs(distinct, max_distance, shard_rows, spanning=True)
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(distinct.join(components, "fingerprint", "left"))
    connected = members.filter("component IS NOT NULL")
    representatives = materialize(
        connected.groupBy("component").agg(F.min("first").alias("leader"))
    )
    singletons = members.filter("component IS NULL").select("fingerprint", "first")
    return (
        salted_join(connected, representatives, "component")
        .select("fingerprint", "leader")
        .union(singletons)
    )
