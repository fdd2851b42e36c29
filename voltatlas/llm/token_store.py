"""Write and read a corpus as raw token ids with constant-time lookup by document.

See `token_files` for the file format. Tasks read and write the files directly, so the folder must be shared
by all executors and accessible to Arrow.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.llm.arrays import to_binary_array, lengths_to_offsets, slice_by_cost
from voltatlas.llm.token_files import (
    KEY_DTYPE,
    MANIFEST_FILE,
    TokenFiles,
    open_for_read,
    shard_name,
    write_index,
    writing,
)
from voltatlas.llm.tokens import Encoder
from voltatlas.operators.sizing import get_source_bytes
from voltatlas.storage import files
from voltatlas.storage.scratch import staged

_SHARD_INPUT_BYTES = 2**26
_IDS_PER_BATCH = 2**21
_KEYS_PER_BATCH = 2**16
_LOCATION_COLUMNS = ("shard", "offset", "length")
_LOCATION_SCHEMA = "doc_id bigint, shard bigint, offset bigint, length bigint"


def write_token_store(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    shards: int | None = None,
    index_keys: int = 2**17,
) -> TokenFiles:
    """Tokenize full texts into a new store in ``folder``, sorted by ``doc_id``, with ``index_keys`` per index file.

    Defaults to one shard per 64 MB of input, capped at the number of shuffle partitions.
    A null or empty text is stored as just the end token id. Rows with a null id are dropped. Duplicate ids
    keep the row whose text sorts first, with nulls first. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise FileExistsError(f"There is a token store in {folder} already.")
    files.make_folder(spark, folder)
    id_type = "<u2" if encoder.largest_id < 2**16 else "<u4"
    shards = shards or _shard_count(documents)

    keyed = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    ).dropna(subset="doc_id")
    sorted_documents = keyed.repartitionByRange(shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_shard = partial(_write_shard, folder=folder, encoder=encoder, id_type=id_type)
    with staged(
        sorted_documents.mapInArrow(write_shard, _LOCATION_SCHEMA)
    ) as locations:
        totals = locations.groupBy("shard").agg(F.sum("length"), F.count("*")).toArrow()
        shard_ids, token_counts, key_counts = (
            column.to_numpy() for column in totals.columns
        )
        index_parts = max(1, math.ceil(key_counts.sum() / index_keys))
        _write_indexes(locations, folder, index_parts)
    shard_tokens = np.bincount(shard_ids, token_counts).astype(np.int64).tolist()
    manifest = {
        "id_type": id_type,
        "shard_tokens": shard_tokens,
        "index_parts": index_parts,
    }
    files.write_json(spark, f"{folder}/{MANIFEST_FILE}", manifest)
    return TokenFiles(folder, **manifest)


def read_stored_keys(spark: SparkSession, store: TokenFiles) -> DataFrame:
    """Return the ``doc_id`` of every stored document."""

    def read_shard_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            if store.shard_tokens[shard]:
                with open_for_read(
                    store.folder, shard_name(shard, "keys")
                ) as keys_file:
                    while key_bytes := keys_file.read(
                        _KEYS_PER_BATCH * KEY_DTYPE.itemsize
                    ):
                        yield pa.record_batch(
                            {"doc_id": np.frombuffer(key_bytes, KEY_DTYPE)}
                        )

    return spark.range(len(store.shard_tokens)).mapInArrow(
        read_shard_keys, "doc_id bigint"
    )


def fetch_documents(keys: DataFrame, store: TokenFiles) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``ids`` for each row of ``keys`` whose ``doc_id`` is found in the index.

    ``start`` is the document's global token offset; ``ids`` are little-endian unsigned 32-bit integers.
    Only keys and locations are shuffled, first by index partition and then by shard.
    """
    hashed = (
        keys.select(F.col("doc_id").cast("bigint"))
        .dropna()
        .withColumn("hash", F.xxhash64("doc_id"))
    )
    lookup_keys = hashed.withColumn("part", F.pmod("hash", store.index_parts))
    by_partition = lookup_keys.hint("rebalance", "part").sortWithinPartitions("part")
    locations = by_partition.mapInArrow(
        partial(_locate_batches, store=store), _LOCATION_SCHEMA
    )
    # Set the partition count explicitly: location rows are much smaller than the token data they point to.
    num_partitions = max(1, len(store.shard_tokens))
    by_range = locations.repartition(
        num_partitions, "shard", F.floor(F.col("offset") / _IDS_PER_BATCH)
    )
    sorted_locations = by_range.sortWithinPartitions("shard", "offset")
    return sorted_locations.mapInArrow(
        partial(_fetch_batches, store=store), "doc_id bigint, start bigint, ids binary"
    )


def _shard_count(documents: DataFrame) -> int:
    spark = documents.sparkSession
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        cores
        * max(1, math.ceil(get_source_bytes(documents) / _SHARD_INPUT_BYTES / cores)),
        shuffle_partitions,
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch], folder: str, encoder: Encoder, id_type: str
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with writing(folder, shard_name(shard, "ids")) as ids_file, writing(
        folder, shard_name(shard, "keys")
    ) as keys_file:
        for batch, ids, bounds in encoder.encode(_deduplicate_sorted_batches(batches)):
            ids_file.write(pa.py_buffer(ids.astype(id_type)))
            keys_file.write(pa.py_buffer(batch["doc_id"].to_numpy().astype(KEY_DTYPE)))
            location_arrays = (
                np.full(len(batch), shard),
                tokens_written + bounds[:-1],
                np.diff(bounds),
            )
            yield pa.record_batch(
                [batch["doc_id"], *location_arrays], ["doc_id", *_LOCATION_COLUMNS]
            )
            tokens_written += len(ids)


def _deduplicate_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    previous_id = None
    for batch in filter(len, batches):
        doc_ids = batch["doc_id"].to_numpy()
        is_first = np.append(doc_ids[0] != previous_id, doc_ids[1:] != doc_ids[:-1])
        yield batch if is_first.all() else batch.filter(is_first)
        previous_id = doc_ids[-1]


def _write_indexes(locations: DataFrame, folder: str, num_partitions: int) -> None:
    def write_partition(table: pa.Table) -> pa.Table:
        entries = table.drop_null()
        location_arrays = {name: entries[name].to_numpy() for name in _LOCATION_COLUMNS}
        write_index(
            folder,
            table["part"][0].as_py(),
            entries["hash"].to_numpy().view(np.uint64),
            **location_arrays,
        )
        return table.select(["part"])[:1]

    hashed = locations.select(
        F.xxhash64("doc_id").alias("hash"), *_LOCATION_COLUMNS
    ).withColumn("part", F.pmod("hash", num_partitions))
    # Add a null placeholder row per partition so that empty partitions also get an index file.
    with_placeholders = hashed.unionByName(
        locations.sparkSession.range(num_partitions).toDF("part"),
        allowMissingColumns=True,
    )
    with_placeholders.groupBy("part").applyInArrow(
        write_partition, "part bigint"
    ).count()


def _locate_batches(
    batches: Iterable[pa.RecordBatch], store: TokenFiles
) -> Iterator[pa.RecordBatch]:
    for partition, batch in _split_batches_by_value(batches, "part"):
        match_indices, entries = store.locate(
            partition, batch["hash"].to_numpy().view(np.uint64)
        )
        location_arrays = (entries[name].astype(np.int64) for name in _LOCATION_COLUMNS)
        yield pa.record_batch(
            [batch["doc_id"].take(match_indices), *location_arrays],
            ["doc_id", *_LOCATION_COLUMNS],
        )


def _fetch_batches(
    batches: Iterable[pa.RecordBatch], store: TokenFiles
) -> Iterator[pa.RecordBatch]:
    shard_starts = lengths_to_offsets(store.shard_tokens)
    for shard, batch in _split_batches_by_value(batches, "shard"):
        offsets = batch["offset"].to_numpy()
        lengths = batch["length"].to_numpy()
        with open_for_read(store.folder, shard_name(shard, "ids")) as ids_file:
            for row_slice in slice_by_cost(lengths, _IDS_PER_BATCH):
                starts, bounds = offsets[row_slice], lengths_to_offsets(
                    lengths[row_slice]
                )
                # Coalesce contiguous documents into a single read.
                run_starts = np.flatnonzero(np.diff(starts - bounds[:-1], prepend=-1))
                ranges = zip(
                    starts[run_starts],
                    np.diff(bounds[run_starts], append=bounds[-1]),
                    strict=True,
                )
                ids = np.concatenate(
                    [store.read_ids(ids_file, *span) for span in ranges],
                    dtype=np.uint32,
                )
                columns = (
                    batch["doc_id"][row_slice],
                    shard_starts[shard] + starts,
                    to_binary_array(ids, bounds),
                )
                yield pa.record_batch(list(columns), ["doc_id", "start", "ids"])


def _split_batches_by_value(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch into runs of equal values in ``column``, which must contain non-negative integers."""
    for batch in batches:
        values = batch[column].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(values, prepend=-1)), len(values)]
        ):
            yield int(values[start]), batch[start:stop]
