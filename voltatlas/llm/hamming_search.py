"""Find all pairs of fingerprints within a small Hamming distance using distributed vantage-point trees.

The upper levels of the trees partition the fingerprints into shards. Each fingerprint is a resident of one
shard per tree, and is also routed as a query to any other shard that its search radius overlaps. Oversized
shards are split again, using tree levels built from a bounded sample. The sample only determines the tree
structure: every fingerprint is still routed through it. Finally, each shard builds the lower levels from all
its residents and searches them with both the residents and the queries routed from other shards.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltatlas.llm.arrays import mix64
from voltatlas.llm.ordering import uniform
from voltatlas.llm.vantage_tree import build_tree
from voltatlas.operators.components import min_component_labels
from voltatlas.operators.sizing import with_join_hint
from voltatlas.storage.scratch import materialize

SHARD_ROWS = 2**15

# A single split divides a shard into up to about a thousand shards.
_SAMPLE_POINTS = 2**14
_LEAF_SIZE = 16
_QUERIES_PER_BATCH = 2**12


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    shard_rows: int = SHARD_ROWS,
    spanning: bool = False,
) -> DataFrame:
    """Return each unordered pair (``a``, ``b``) of ``fingerprint`` values within Hamming distance ``max_distance``.

    Fingerprints must be distinct 64-bit integers. With ``spanning``, each task reduces its pairs to a spanning
    forest with the same connected components, so a dense cluster produces about one row per member.
    """
    if shard_rows < 1:
        raise ValueError("shard_rows must be positive.")
    assignments = fingerprints.selectExpr(
        "explode(array(0, 1)) AS half", "0L AS shard", "fingerprint", "0L AS owed"
    )
    search_fn = partial(_search_shard, max_distance=max_distance, spanning=spanning)
    split_fn = partial(_split_shard, max_distance=max_distance, shard_rows=shard_rows)
    pair_dfs = []
    for depth in count():
        count_exprs = F.count_if(F.col("owed") == 0).alias("residents"), F.count(
            "*"
        ).alias("queries")
        shard_sizes = materialize(
            assignments.groupBy("half", "shard").agg(*count_exprs)
        )
        min_size, max_size = shard_sizes.agg(
            F.zeroifnull(F.min("residents")), F.zeroifnull(F.max("residents"))
        ).first()
        with_sizes = assignments.join(with_join_hint(shard_sizes), ["half", "shard"])
        is_within_limit = F.col("residents") <= shard_rows
        if min_size <= shard_rows:
            pair_dfs.append(
                _apply_to_shard_slices(
                    with_sizes.filter(is_within_limit),
                    F.lit(True),
                    8 * shard_rows,
                    search_fn,
                    "a bigint, b bigint",
                )
            )
        if max_size <= shard_rows:
            break
        is_sampled = (
            uniform("fingerprint", F.lit(depth)) * F.col("residents") < _SAMPLE_POINTS
        )
        assignments = materialize(
            _apply_to_shard_slices(
                with_sizes.filter(~is_within_limit),
                is_sampled,
                2 * shard_rows,
                split_fn,
                assignments.schema.toDDL(),
            )
        )
    return reduce(DataFrame.union, pair_dfs)


def _apply_to_shard_slices(
    assignments: DataFrame,
    in_tree: Column,
    slice_rows: int,
    shard_fn: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``shard_fn`` to slices of each shard's queries, replicating residents matching ``in_tree`` to every slice."""
    num_slices = F.ceil(F.col("queries") / slice_rows)
    queries = assignments.withColumns(
        {
            "slice": F.pmod(F.xxhash64("fingerprint"), num_slices),
            "is_query": F.lit(True),
        }
    )
    tree_points = assignments.filter((F.col("owed") == 0) & in_tree).select(
        "*", F.explode(F.sequence(F.lit(0), num_slices - 1)), F.lit(False)
    )

    def process_slice(table: pa.Table) -> pa.Table:
        is_query = table["is_query"].to_numpy()
        fingerprints, owed = (
            table[name].to_numpy().view(np.uint64) for name in ("fingerprint", "owed")
        )
        (shard,) = table[:1].to_pylist()
        return shard_fn(
            shard, fingerprints[~is_query], fingerprints[is_query], owed[is_query]
        )

    group_keys = ("half", "shard", "slice")
    return (
        queries.union(tree_points)
        .repartition(*group_keys)
        .groupBy(*group_keys)
        .applyInArrow(process_slice, schema)
    )


def _split_shard(
    shard: dict,
    sample: np.ndarray,
    queries: np.ndarray,
    owed: np.ndarray,
    max_distance: int,
    shard_rows: int,
) -> pa.Table:
    # Target a size below the shard limit to allow for sampling error.
    target_leaf_size = 2 * len(sample) * shard_rows // (3 * shard["residents"])
    tree = build_tree(
        sample, shard["half"], max(target_leaf_size, min(_LEAF_SIZE, len(sample) // 2))
    )
    routes = [*tree.route(queries, owed, max_distance)] or [[np.empty(0, np.int64)] * 3]
    query_idx, leaf_ids, owed = map(np.concatenate, zip(*routes, strict=True))
    return pa.table(
        {
            "half": np.full(len(query_idx), tree.half, np.int32),
            "shard": mix64(leaf_ids, shard["shard"]).view(np.int64),
            "fingerprint": queries[query_idx].view(np.int64),
            "owed": owed.view(np.int64),
        }
    )


def _search_shard(
    shard: dict,
    residents: np.ndarray,
    queries: np.ndarray,
    owed: np.ndarray,
    max_distance: int,
    spanning: bool,
) -> pa.Table:
    tree = build_tree(residents, shard["half"], _LEAF_SIZE)
    pairs = np.empty((2, 0), np.uint64)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        pairs = np.concatenate(
            [pairs, tree.partners(queries[batch], owed[batch], max_distance)], axis=1
        )
        if spanning:
            nodes, endpoints = np.unique(pairs, return_inverse=True)
            roots = nodes[
                min_component_labels(*endpoints.reshape(pairs.shape), len(nodes))
            ]
            pairs = np.stack([roots, nodes])[:, roots != nodes]
    return pa.table({"a": pairs[0].view(np.int64), "b": pairs[1].view(np.int64)})
