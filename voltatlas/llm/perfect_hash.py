"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into small buckets. Each bucket stores a pilot: a salt that maps its keys to slots without
collisions. Large buckets are placed first, while most slots are free. Single-key buckets are placed last and
store a free slot directly. As a result, ``n`` keys fill exactly ``n`` slots, and a lookup reads one pilot.
"""

from itertools import count

import numpy as np

from voltatlas.llm.arrays import mix64

PILOT_DTYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2


def bucket_count(num_slots: int) -> int:
    """Return the number of buckets, each with one pilot, for ``num_slots`` keys."""
    return -(-num_slots // _KEYS_PER_BUCKET)


def compute_buckets(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    """Return the bucket (pilot index) for each of the 64-bit key ``hashes``."""
    return (mix64(hashes) % bucket_count(num_slots)).astype(np.int64)


def compute_slots(hashes: np.ndarray, pilots: np.ndarray, num_slots: int) -> np.ndarray:
    """Return the slot for each key, given its pilot. An unknown key maps to another key's slot."""
    return np.where(
        pilots < 0,
        ~pilots,
        (mix64(hashes, np.abs(pilots)) % num_slots).astype(np.int64),
    )


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find the pilots for one or more distinct ``hashes``. The salt search is vectorized over same-size buckets."""
    if not np.diff(np.sort(hashes)).all():
        raise ValueError("A perfect hash needs distinct keys.")
    buckets = compute_buckets(hashes, len(hashes))
    sizes = np.bincount(buckets, minlength=bucket_count(len(hashes)))
    hashes_by_bucket = hashes[np.argsort(buckets)]
    starts = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    slot_owner = np.empty(len(hashes), np.int64)
    is_free = np.ones(len(hashes), bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        salts = count(1)
        while len(pending):
            key_idx = starts[pending, None] + np.arange(size)
            salt = next(salts)
            slots = compute_slots(
                hashes_by_bucket[key_idx], np.array(salt), len(hashes)
            )
            candidates = np.flatnonzero(is_free[slots].all(axis=1))
            slot_owner[slots[candidates]] = key_idx[candidates]
            placed = candidates[
                (slot_owner[slots[candidates]] == key_idx[candidates]).all(axis=1)
            ]
            pilots[pending[placed]], is_free[slots[placed]] = salt, False
            pending = np.delete(pending, placed)
    pilots[sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
