"""A vantage-point tree over 64-bit fingerprints, built and searched breadth-first.

Each node splits its points at the median Hamming distance to one of them, the vantage point. By the
triangle inequality, a query at distance ``g`` from the other side of the split is at least ``g`` from every
point on that side. Over all 64 bits this prunes little, since nearly all distances are close to 32. Two
optimizations make the search cheap while keeping it exact:

- Each node measures the distance within one byte. Lower bounds from different bytes add up along a path.
- Points within ``k`` bits are within ``k // 2`` in one of their 32-bit halves. Each half therefore has its
  own tree, which splits on that half first and limits the search radius in it to ``k // 2``.

A query's distance lower bound is stored in a bitmask, ``bound_mask``, where the number of set bits in each
byte equals that byte's bound. The mask is 0 if and only if the query is on its own root-to-leaf path.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from voltatlas.llm.arrays import lengths_to_offsets, mix64, segment_ids, expand_ranges

_LOW_HALF_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class VantageTree:
    """An array-backed tree with ``points`` in leaf order and one entry per node in the other arrays.

    A node covers ``size`` points starting at ``start``. Those within ``radius`` of ``vantage``, in the byte at
    ``shift``, go to child ``inner`` and the rest to child ``inner + 1``. Leaves have ``inner`` set to -1.
    """

    half: int
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    inner: np.ndarray
    vantage: np.ndarray
    shift: np.ndarray
    radius: np.ndarray

    def route(
        self, queries: np.ndarray, bound_mask: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query index, leaf, bound mask) for all leaves that may contain a query's neighbour.

        When a node separates two points, only the inner point searches for the other.
        """
        half_mask = _LOW_HALF_MASK << np.uint64(32 * self.half)
        query_indices = np.arange(len(queries))
        node = np.zeros(len(queries), np.int64)
        while len(query_indices):
            is_leaf = self.inner[node] < 0
            yield query_indices[is_leaf], node[is_leaf], bound_mask[is_leaf]
            query_indices = query_indices[~is_leaf]
            node = node[~is_leaf]
            bound_mask = bound_mask[~is_leaf]

            shift, inner = self.shift[node], self.inner[node]
            margin = (
                _byte_distance(queries[query_indices], self.vantage[node], shift)
                - self.radius[node]
            )
            is_outside = margin > 0
            gap = np.where(is_outside, margin, 1 - margin)
            far_bound_mask = bound_mask | (((1 << gap) - 1).astype(np.uint64) << shift)
            visit_far_child = np.bitwise_count(far_bound_mask) <= max_distance
            visit_far_child &= (
                np.bitwise_count(far_bound_mask & half_mask) <= max_distance // 2
            )
            visit_far_child &= ~is_outside | (bound_mask != 0)
            query_indices = np.concatenate(
                [query_indices, query_indices[visit_far_child]]
            )
            node = np.concatenate(
                [inner + is_outside, (inner + ~is_outside)[visit_far_child]]
            )
            bound_mask = np.concatenate([bound_mask, far_bound_mask[visit_far_child]])

    def partners(
        self, queries: np.ndarray, bound_mask: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, neighbour) pairs within ``max_distance``. Each pair is found once across the two trees."""
        pairs = []
        for query_indices, leaf, leaf_bound_mask in self.route(
            queries, bound_mask, max_distance
        ):
            visit_ids = segment_ids(self.size[leaf])
            a = queries[query_indices][visit_ids]
            b = self.points[expand_ranges(self.start[leaf], self.size[leaf])]
            match_indices = np.flatnonzero(np.bitwise_count(a ^ b) <= max_distance)
            a = a[match_indices]
            b = b[match_indices]
            is_cross_leaf = leaf_bound_mask[visit_ids[match_indices]] != 0
            owner_half = np.bitwise_count((a ^ b) & _LOW_HALF_MASK) > max_distance // 2
            pairs.append(
                np.stack([a, b])[
                    :, (is_cross_leaf | (a < b)) & (owner_half == self.half)
                ]
            )
        return tuple(np.concatenate(pairs, axis=1))


def build_tree(points: np.ndarray, half: int, leaf_size: int) -> VantageTree:
    """Build a tree from one or more distinct ``points``. The result is independent of input order."""
    points = points[np.argsort(mix64(points))]
    levels, num_nodes = [], 0
    start = np.array([0])
    size = np.array([len(points)])
    while len(start):
        num_nodes += len(start)
        split_nodes = np.flatnonzero(size > leaf_size)
        inner = np.full(len(start), -1)
        radius = np.zeros_like(start)
        shift = np.zeros(len(start), np.uint64)
        inner[split_nodes] = num_nodes + 2 * np.arange(len(split_nodes))
        vantage = points[
            start + (mix64(start, len(levels)) >> 1).astype(np.int64) % size
        ]

        point_indices = expand_ranges(start[split_nodes], size[split_nodes])
        split_ids = segment_ids(size[split_nodes])
        members = points[point_indices]
        centres = vantage[split_nodes][split_ids]
        varying_bits = np.bitwise_or.reduceat(
            members ^ centres, lengths_to_offsets(size[split_nodes])[:-1]
        )
        shift[split_nodes] = _choose_split_byte(varying_bits, half, turn=len(levels))
        distance = _byte_distance(members, centres, shift[split_nodes][split_ids])
        cumulative_counts = (
            np.bincount(9 * split_ids + distance, minlength=9 * len(split_nodes))
            .reshape(-1, 9)
            .cumsum(axis=1)
        )
        radius[split_nodes] = np.abs(
            2 * cumulative_counts - size[split_nodes, None]
        ).argmin(axis=1)
        child_ids = 2 * split_ids + (distance > radius[split_nodes][split_ids])
        points[point_indices] = members[np.argsort(child_ids, kind="stable")]

        levels.append((start, size, inner, vantage, shift, radius))
        size = np.bincount(child_ids)
        start = point_indices[lengths_to_offsets(size)[:-1]]
    return VantageTree(half, points, *map(np.concatenate, zip(*levels, strict=True)))


def _choose_split_byte(varying_bits: np.ndarray, half: int, turn: int) -> np.ndarray:
    """Return the bit shift of the first varying byte, checking the tree's half round-robin, then the other half."""
    shifts = np.uint64(
        [
            32 * half_index + 8 * ((turn + step) % 4)
            for half_index in (half, 1 - half)
            for step in range(4)
        ]
    )
    return shifts[((varying_bits[:, None] >> shifts) & 0xFF != 0).argmax(axis=1)]


def _byte_distance(a: np.ndarray, b: np.ndarray, shift: np.ndarray) -> np.ndarray:
    return np.bitwise_count(((a ^ b) >> shift) & 0xFF).astype(np.int64)
