"""Arrow and NumPy helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of times the size of the text they describe.
_CHUNK_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def slice_by_cost(costs: np.ndarray, budget: int) -> list[slice]:
    """Consecutive slices that each cost at most ``budget`` plus their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(costs)])
    ]


def slice_by_text_size(texts: pa.Array) -> list[slice]:
    """Slices of about a megabyte of whole texts."""
    return slice_by_cost(pc.binary_length(texts).fill_null(0).to_numpy(), _CHUNK_BYTES)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, about a megabyte of their column ``text`` at a time."""
    return (
        batch[rows] for batch in batches for rows in slice_by_text_size(batch["text"])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one stops."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges with these starts and lengths, in order."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For items of these lengths laid end to end, the item at each position."""
    return np.repeat(np.arange(len(lengths)), lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their bounds. A null has no bytes."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each range of ``items``, without copying them."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Scramble 64-bit values one to one, in a different way for each salt."""
    mixed = (
        values.astype(np.uint64, copy=False)
        + (np.atleast_1d(salt).astype(np.uint64) + 1) * _GOLDEN
    )
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed
