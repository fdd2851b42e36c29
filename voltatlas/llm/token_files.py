"""Token store file format and single-document lookups without Spark.

All numbers are little-endian.

``shard-<n>.ids``
    The concatenated raw token ids of documents, in ascending key order within and across shards.
``shard-<n>.keys``
    Those documents' 64-bit keys.
``index-<n>.mph``
    The index of keys in hash partition ``n``: a 64-bit key count, the `perfect_hash` pilots, and one
    `ENTRY_DTYPE` record per slot. The index stores 32-bit fingerprints instead of keys, so lookups of
    missing keys have a false positive rate of one in four billion.
``store.json``
    The manifest, with the fields of `TokenFiles`. It is written last, so a store without it is incomplete.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from voltatlas.llm.arrays import mix64
from voltatlas.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from voltatlas.storage.task_files import resolve_filesystem

MANIFEST_FILE = "store.json"
KEY_DTYPE = np.dtype("<i8")
ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u4")]
)

# One random read costs about as much as reading this many extra items sequentially.
_ITEMS_PER_READ = 256


@dataclass(frozen=True)
class TokenFiles:
    """A complete token store: its NumPy ``id_type``, token count per shard, and number of index files."""

    folder: str
    id_type: str
    shard_tokens: list[int]
    index_parts: int

    @classmethod
    def open(cls, folder: str) -> "TokenFiles":
        """Open the store in ``folder``, a local path or a URI on a filesystem accessible to Arrow."""
        with open_for_read(folder, MANIFEST_FILE) as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes four small reads regardless of store size."""
        hashes = key_hashes(np.array([key]))
        _, entries = self.locate(
            int(hashes.view(np.int64)[0]) % self.index_parts, hashes
        )
        if not len(entries):
            return None
        with open_for_read(
            self.folder, shard_name(entries[0]["shard"], "ids")
        ) as shard_file:
            return self.read_ids(shard_file, entries[0]["offset"], entries[0]["length"])

    def locate(
        self, partition: int, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up `key_hashes` from one index partition and return the positions and entries of those found."""
        with open_for_read(self.folder, _index_name(partition)) as index_file:
            num_slots = int.from_bytes(index_file.read(KEY_DTYPE.itemsize), "little")
            if not num_slots:
                return np.empty(0, np.int64), np.empty(0, ENTRY_DTYPE)
            num_buckets = bucket_count(num_slots)
            pilots = _read_items(
                index_file,
                KEY_DTYPE.itemsize,
                PILOT_DTYPE,
                num_buckets,
                compute_buckets(hashes, num_slots),
            )
            table_start = KEY_DTYPE.itemsize + num_buckets * PILOT_DTYPE.itemsize
            entries = _read_items(
                index_file,
                table_start,
                ENTRY_DTYPE,
                num_slots,
                compute_slots(hashes, pilots, num_slots),
            )
        match_indices = np.flatnonzero(entries["fingerprint"] == _fingerprints(hashes))
        return match_indices, entries[match_indices]

    def read_ids(
        self, shard_file: pa.NativeFile, offset: int, length: int
    ) -> np.ndarray:
        """Read a range of token ids from an open shard file."""
        item_size = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            shard_file.read_at(int(length) * item_size, int(offset) * item_size),
            self.id_type,
        )


def key_hashes(keys: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of 64-bit keys as unsigned integers. Distinct keys never collide."""
    return np.array(
        [xxh64_intdigest(key, 42) for key in keys.astype(KEY_DTYPE).reshape(-1, 1)],
        np.uint64,
    )


def shard_name(shard: int, extension: str) -> str:
    """Return the name of a shard's ``ids`` or ``keys`` file."""
    return f"shard-{shard:06d}.{extension}"


def write_index(
    folder: str, partition: int, hashes: np.ndarray, **locations: np.ndarray
) -> None:
    """Write one index file from the ``shard``, ``offset`` and ``length`` of each of its keys."""
    pilots = np.empty(0, PILOT_DTYPE)
    entries = np.empty(len(hashes), ENTRY_DTYPE)
    if len(hashes):
        pilots = find_pilots(hashes)
        slots = compute_slots(
            hashes, pilots[compute_buckets(hashes, len(hashes))], len(hashes)
        )
        for name, values in {"fingerprint": _fingerprints(hashes), **locations}.items():
            entries[name][slots] = values
    with writing(folder, _index_name(partition)) as index_file:
        for section in (np.array(len(hashes), KEY_DTYPE), pilots, entries):
            index_file.write(section.tobytes())


def open_for_read(folder: str, name: str) -> pa.NativeFile:
    """Open a store file for random access."""
    filesystem, path = resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


@contextmanager
def writing(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task failures and retries are safe."""
    filesystem, path = resolve_filesystem(folder)
    temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def _index_name(partition: int) -> str:
    return f"index-{partition:06d}.mph"


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes, 2**32) >> 32).astype(np.uint32)


def _read_items(
    file: pa.NativeFile,
    start: int,
    dtype: np.dtype,
    num_items: int,
    indices: np.ndarray,
) -> np.ndarray:
    if len(indices) * _ITEMS_PER_READ >= num_items:
        return np.frombuffer(file.read_at(num_items * dtype.itemsize, start), dtype)[
            indices
        ]
    byte_offsets = (start + indices * dtype.itemsize).tolist()
    return np.frombuffer(
        b"".join(file.read_at(dtype.itemsize, offset) for offset in byte_offsets), dtype
    )
