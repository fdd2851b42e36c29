"""Multiprobe cross-polytope LSH for unit vectors (Andoni et al., 2015).

Each vector is pseudo-randomly rotated by three rounds of random sign flips and a fast Hadamard transform,
then hashed to its nearest signed axis. Each table concatenates enough of these hashes to address its
buckets, using fewer axes for the last hash. Queries also probe the buckets of the next-nearest axes.
"""

from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3
_COSTS_PER_BATCH = 2**21


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each row. The row length must be a power of two."""
    num_rows, width = vectors.shape
    # Transpose so that each butterfly operates on long runs of contiguous memory.
    result = vectors.T.copy()
    for stride in (2**step for step in range(width.bit_length() - 1)):
        low, high = np.moveaxis(
            result.reshape(width // (2 * stride), 2, stride * num_rows), 1, 0
        )
        low[:], high[:] = low + high, low - high
    return result.T / width**0.5


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``count`` tables of 2 ** ``bits`` buckets. The vector dimension ``width`` must be a power of two."""

    count: int
    bits: int
    width: int
    seed: int

    def probe(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return one row per vector with its ``num_probes`` most likely buckets in each table.

        A single probe returns the vector's own bucket. Bucket ids are unique across tables.
        """
        batch_size = max(1, _COSTS_PER_BATCH // (2 * self.width * num_probes))
        batches = (
            vectors[start : start + batch_size].astype(np.float32)
            for start in range(0, len(vectors), batch_size)
        )
        return np.block(
            [
                [
                    self._probe_table(batch, table_idx, num_probes)
                    for table_idx in range(self.count)
                ]
                for batch in batches
            ]
        )

    def _probe_table(
        self, vectors: np.ndarray, table_idx: int, num_probes: int
    ) -> np.ndarray:
        buckets = np.full((len(vectors), 1), table_idx)
        costs = np.zeros((len(vectors), 1), np.float32)
        for bit_offset in range(0, self.bits, self.width.bit_length()):
            bits = min(self.width.bit_length(), self.bits - bit_offset)
            rotated = self._rotate(vectors, table_idx, bit_offset)[:, : 2 ** (bits - 1)]
            projections = np.hstack([rotated, -rotated])
            axis_costs = (projections.max(axis=1, keepdims=True) - projections) ** 2
            axes, axis_costs = _select_lowest_cost(
                np.broadcast_to(np.arange(2**bits), axis_costs.shape),
                axis_costs,
                num_probes,
            )
            buckets = (buckets[:, :, None] << bits | axes[:, None, :]).reshape(
                len(vectors), -1
            )
            costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                len(vectors), -1
            )
            buckets, costs = _select_lowest_cost(buckets, costs, num_probes)
        return buckets

    def _rotate(self, vectors: np.ndarray, *seed_keys: int) -> np.ndarray:
        for signs in np.random.default_rng([self.seed, *seed_keys]).choice(
            np.float32([-1, 1]), (_ROTATION_ROUNDS, self.width)
        ):
            vectors = hadamard_transform(vectors * signs)
        return vectors


def _select_lowest_cost(
    candidates: np.ndarray, costs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if costs.shape[1] <= k:
        return candidates, costs
    indices = (
        costs.argmin(axis=1, keepdims=True)
        if k == 1
        else costs.argpartition(k - 1, axis=1)[:, :k]
    )
    return np.take_along_axis(candidates, indices, 1), np.take_along_axis(
        costs, indices, 1
    )
