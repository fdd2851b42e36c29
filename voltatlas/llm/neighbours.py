"""Approximate nearest neighbour search by cosine similarity, using `cross_polytope` LSH with exact reranking.

Each vector is assigned to one bucket per hash table, and each query to the buckets it probes. Similarities
are computed within each bucket, and tasks emit only the top candidates per query. Oversized buckets are
split into slices, with their queries replicated to every slice.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltatlas.llm.arrays import segment_ids, expand_ranges
from voltatlas.llm.cross_polytope import CrossPolytopeLSH
from voltatlas.llm.ordering import bounded_sample
from voltatlas.operators.sizing import with_join_hint
from voltatlas.storage.scratch import materialize

_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SCORES_PER_BATCH = 2**21
_SLICE_BUCKETS = 8


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    tables: int = 8,
    bucket_rows: int = 256,
    tuning_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact cosine similarity in double precision.
    Ties go to the smaller id, and a query never matches its own id. All vectors are indexed. The probe count
    is the smallest that reaches ``recall`` on a sample of at most ``tuning_queries`` queries. Queries with
    fewer than ``k`` results are retried with more probes until they have ``k`` or have probed every bucket.

    Rows with a null id are ignored, as are vectors that are null, zero, or contain a null or non-finite
    component. Shorter vectors are zero-padded. Matches are deduplicated by id, keeping the highest score.
    """
    if min(k, tables, bucket_rows, tuning_queries) < 1:
        raise ValueError("k, tables, bucket_rows and tuning_queries must be positive.")
    indexed = materialize(_limit_duplicate_vectors(_filter_valid_vectors(vectors), k))
    pending = _filter_valid_vectors(queries)
    sizes = indexed.select(F.size("embedding"), F.lit(1)).union(
        pending.select(F.size("embedding"), F.lit(0))
    )
    max_dim, num_rows = (
        sizes.toDF("size", "rows").agg(F.max("size"), F.sum("rows")).first()
    )
    width = 2 ** ((max_dim or 1) - 1).bit_length()
    index = CrossPolytopeLSH(
        tables,
        max(width.bit_length(), ((num_rows or 0) // bucket_rows).bit_length()),
        width,
        seed,
    )

    sample = (
        bounded_sample(pending, "vec_id", tuning_queries)
        .dropDuplicates(["vec_id"])
        .toArrow()
    )
    num_probes = _tune_probe_count(recall, index, sample, indexed, k)
    bucketed = _assign_buckets(indexed, index, 1)
    num_slices = F.ceil(F.count("*") / (_SLICE_BUCKETS * bucket_rows)).alias("slices")
    hot_buckets = with_join_hint(
        materialize(bucketed.groupBy("bucket").agg(num_slices).filter("slices > 1"))
    )

    results = []
    while True:
        matches = materialize(
            _search_buckets(
                bucketed,
                _assign_buckets(pending, index, num_probes),
                hot_buckets,
                k,
                width,
            )
        )
        completed_ids = matches.filter(F.col("rank") == k).select("query_id")
        pending = pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        if num_probes >= 2 ** index.bits or pending.isEmpty():
            return reduce(DataFrame.unionByName, [*results, matches])
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        num_probes = min(16 * num_probes, 2**index.bits)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` + 1 smallest ids per distinct vector, as no others can rank. Tasks prune before the shuffle."""
    id_rank = F.dense_rank().over(
        Window.partitionBy(F.xxhash64("embedding"), F.hash("embedding")).orderBy(
            "vec_id"
        )
    )
    return (
        vectors.withColumn("place", id_rank)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _assign_buckets(
    vectors: DataFrame, index: CrossPolytopeLSH, num_probes: int
) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def probe_buckets(embeddings: pa.Array) -> pa.Array:
        buckets = index.probe(
            _normalize_embeddings(embeddings, index.width), num_probes
        )
        return pa.ListArray.from_arrays(
            np.arange(len(buckets) + 1) * buckets.shape[1], buckets.ravel()
        )

    # explode_outer stops the optimizer from evaluating the UDF a second time to filter out empty arrays.
    return vectors.withColumn("bucket", F.explode_outer(probe_buckets("embedding")))


def _search_buckets(
    vectors: DataFrame, queries: DataFrame, hot_buckets: DataFrame, k: int, width: int
) -> DataFrame:
    def score_slice(table: pa.Table) -> pa.Table:
        is_query = table["is_query"].to_numpy()
        ids = table["vec_id"].to_numpy()
        unit_vectors = _normalize_embeddings(table["embedding"].combine_chunks(), width)
        return _exact_top_k(
            ids[is_query],
            unit_vectors[is_query],
            ids[~is_query],
            unit_vectors[~is_query],
            k,
        ).drop_columns("row")

    vector_slice = F.pmod(F.xxhash64("vec_id"), "slices")
    all_slices = F.sequence(F.lit(0), F.col("slices") - 1)
    combined = vectors.withColumn("is_query", F.lit(False)).union(
        queries.withColumn("is_query", F.lit(True))
    )
    slice_ids = F.when(F.col("is_query"), all_slices).otherwise(F.array(vector_slice))
    sliced = (
        combined.join(hot_buckets, "bucket", "left")
        .fillna({"slices": 1})
        .withColumn("slice", F.explode(slice_ids))
    )
    return _top_k_per_query(
        sliced.repartition("bucket", "slice")
        .groupBy("bucket", "slice")
        .applyInArrow(score_slice, _SCORED_SCHEMA),
        k,
    )


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ids per query, deduplicating candidates found in several hash tables."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    deduplicated = scored.groupBy("query_id", "vec_id").agg(
        F.max(F.struct(*scored.columns[2:])).alias("best")
    )
    ranked = deduplicated.select("query_id", "vec_id", "best.*").withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", *scored.columns[1:]
    )


def _tune_probe_count(
    recall: float, index: CrossPolytopeLSH, sample: pa.Table, vectors: DataFrame, k: int
) -> int:
    """Return the number of probes per hash table needed to reach ``recall`` on the queries in ``sample``."""
    query_ids = sample["vec_id"].to_numpy()
    queries = _normalize_embeddings(sample["embedding"].combine_chunks(), index.width)

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _normalize_embeddings(batch["embedding"], index.width)
            if len(
                top_k := _exact_top_k(
                    query_ids, queries, batch["vec_id"].to_numpy(), unit_vectors, k
                )
            ):
                buckets = pa.array(
                    list(index.probe(unit_vectors[top_k["row"].to_numpy()], 1))
                )
                yield from top_k.drop_columns("row").append_column(
                    "buckets", buckets
                ).to_batches()

    ground_truth = _top_k_per_query(
        vectors.mapInArrow(
            brute_force_search, f"{_SCORED_SCHEMA}, buckets array<bigint>"
        ),
        k,
    ).collect()

    def reaches_recall(num_probes: int) -> bool:
        query_buckets = dict(
            zip(query_ids.tolist(), index.probe(queries, num_probes), strict=True)
        )
        return sum(
            np.isin(pair.buckets, query_buckets[pair.query_id]).any()
            for pair in ground_truth
        ) >= recall * len(ground_truth)

    num_probes = 1
    while (
        ground_truth and num_probes < 2 ** index.bits and not reaches_recall(num_probes)
    ):
        num_probes += 1 + num_probes // 4
    return num_probes


def _exact_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    unit_vectors: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each query's exact top ``k`` vectors and their ``row`` indices, or more than ``k`` if ids repeat."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    limit = min(k + len(ids) - len(np.unique(ids)), len(ids))
    batch_size = max(1, _SCORES_PER_BATCH // max(len(ids), 1))
    for start in range(0, len(queries) if limit else 0, batch_size):
        approx_scores = queries[start : start + batch_size] @ unit_vectors.T
        approx_scores[query_ids[start : start + batch_size, None] == ids] = -np.inf
        query_idx, row_idx = np.nonzero(
            approx_scores
            > np.partition(approx_scores, -limit, axis=1)[:, [-limit]] - 1e-12
        )
        query_idx += start
        # Matrix product rounding depends on row position, so rescore to give identical vectors identical scores.
        chunks = np.array_split(
            np.arange(len(row_idx)),
            1 + len(row_idx) * unit_vectors.shape[1] // _SCORES_PER_BATCH,
        )
        scores = np.concatenate(
            [
                (queries[query_idx[chunk]] * unit_vectors[row_idx[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        order = order[expand_ranges(0, np.bincount(query_idx - start)) < limit]
        results.append((query_idx[order], row_idx[order], scores[order]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[row_idx],
            "score": scores,
            "row": row_idx,
        }
    )


def _normalize_embeddings(embeddings: pa.Array, width: int) -> np.ndarray:
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix[segment_ids(lengths), expand_ranges(0, lengths)] = (
        embeddings.flatten().to_numpy()
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
