"""Connected components by iterative graph contraction.

Each iteration assigns random ranks to the nodes and partitions the edges by their higher-ranked endpoint.
Each task computes the local components of its edges and labels them with their lowest-ranked node. Local
components that share a node are linked to form the next, smaller graph. At least a constant fraction of
the nodes is expected to be eliminated per iteration (Boegeholz et al., "In-database connected component
analysis", 2020), so the number of iterations is logarithmic regardless of graph diameter.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltatlas.operators.sizing import materialize_if_large, get_task_row_limit
from voltatlas.storage.scratch import materialize

# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Edges are narrow rows, so a chunk can hold several times the per-task row limit.
_CHUNK_TASKS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the undirected edges ``a``-``b``.

    Nodes must be non-null numbers or strings. Each component is labelled with an arbitrary one of its nodes.
    """
    parent_mappings = []
    for seed in count():
        local_components = materialize(_merge_within_partitions(edges, seed))
        parents = local_components.groupBy("node").agg(
            F.min("group").alias("component"), F.max("group").alias("_last")
        )
        parent_mappings.append(parents.drop("_last"))
        shared_nodes = parents.filter("component != _last")
        if shared_nodes.isEmpty():
            break
        links = local_components.join(shared_nodes, "node").filter("group != component")
        edges = links.selectExpr("group AS a", "component AS b").distinct()

    components = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        final_labels = materialize_if_large(components).toDF(
            "component", "_merged_into"
        )
        components = parents.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(_merged_into, component) AS component"
        )
    return components


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_rank", f"xxhash64({seed}, b) AS b_rank"
    )
    # Unlike repartition, rebalance splits the skewed partition of a high-degree node.
    partitioned = ranked.withColumn("_owner", F.greatest("a_rank", "b_rank")).hint(
        "rebalance", "_owner"
    )
    node_type = edges.schema["a"].dataType
    schema = StructType().add("node", node_type).add("group", node_type)
    merge = partial(
        _merge_chunks, chunk_rows=_CHUNK_TASKS * get_task_row_limit(edges.sparkSession)
    )
    return (
        partitioned.sortWithinPartitions("_owner")
        .drop("_owner")
        .mapInArrow(merge, schema)
    )


def _merge_chunks(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's edges in chunks to keep task memory independent of partition size."""
    chunk, row_count = [], 0
    for batch in batches:
        chunk.append(batch)
        row_count += batch.num_rows
        if row_count >= chunk_rows:
            yield _merge_edges(pa.Table.from_batches(chunk))
            chunk, row_count = [], 0
    if row_count:
        yield _merge_edges(pa.Table.from_batches(chunk))


def _merge_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    a, b = np.split(np.argsort(rank_order)[codes], 2)
    return pa.record_batch(
        {"node": nodes, "group": nodes.take(min_component_labels(a, b, len(nodes)))}
    )


def min_component_labels(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest id reachable via the in-memory edges ``a``-``b``."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return root
