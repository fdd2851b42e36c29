"""Tests for cross-polytope LSH nearest-neighbour search, verified against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows
from voltatlas.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from voltatlas.llm.neighbours import nearest_neighbours
from voltatlas.llm.queries import embedding_neighbours


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema))
    )


def compute_recall(neighbours_df, vectors: np.ndarray, query_ids) -> float:
    """Validate the scores and ranking, then return recall@5 against the exact nearest neighbours."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = sorted(neighbours_df.collect()), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    for i, query_id in enumerate(query_ids):
        cosines, top_k = (unit_vectors * unit_vectors[query_id]).sum(axis=1), rows[
            5 * i : 5 * i + 5
        ]
        assert [row.score for row in top_k] == pytest.approx(
            [cosines[row.vec_id] for row in top_k], abs=1e-14
        )
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        cosines[query_id] = -2
        hits += len(
            {row.vec_id for row in top_k}
            & set(np.argsort(-cosines, kind="stable")[:5].tolist())
        )
    return hits / len(rows)


def test_hadamard_transform_matches_explicit_matrix():
    matrix = np.ones((1, 1))
    for _ in range(5):
        assert hadamard_transform(np.eye(len(matrix))) == pytest.approx(
            matrix / len(matrix) ** 0.5
        )
        matrix = np.kron([[1, 1], [1, -1]], matrix)


def test_probe_sets_are_nested_and_eventually_cover_all_buckets():
    lsh = CrossPolytopeLSH(count=2, bits=6, width=8, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, 8))
    for single_probe, multi_probe, full_probe in zip(
        *(lsh.probe(vectors, probes).tolist() for probes in (1, 9, 64)), strict=True
    ):
        assert (
            len(set(multi_probe)) == 18
            and set(single_probe) < set(multi_probe)
            and sorted(full_probe) == list(range(128))
        )


def test_recall_on_sample_table(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            embedding_neighbours(spark, sample_dir), vectors, range(0, len(rows), 50)
        )
        >= 0.9
    )


def test_recall_generalizes_to_held_out_queries(spark):
    vectors = np.random.default_rng(1).normal(size=(6000, 24))
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 10 = 0"),
        bucket_rows=32,
        tuning_queries=40,
    )
    assert 0.9 <= compute_recall(neighbours_df, vectors, range(0, 6000, 10)) < 1


def test_splits_buckets_skewed_by_duplicates_and_breaks_ties_by_smallest_id(
    spark, large_input_plans
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 16))
    vectors[0::3] = vectors[0]
    vectors[1::3] = vectors[1] + 1e-3 * rng.normal(size=(300, 16))
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id IN (0, 1, 6, 600, 601)"),
        bucket_rows=8,
    )
    assert compute_recall(neighbours_df, vectors, [0, 1, 6, 600, 601]) == 1


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        *[(0, [1, 0, 0])] * 2,
        (1, [-1e300, 0, 0]),
        (2, [1e-300, 1e-300]),
        (3, [0, 0, 1]),
        (3, [3, 0, 4]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0, 0],
        [1, None, 0],
        [1, math.nan, 0],
        [math.inf, 0, 0],
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1, 0, 0])]
    )
    neighbours_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)"),
        recall=0.0,
    )
    assert_same_rows(
        neighbours_df, [(0, 1, 2, 0.5**0.5), (0, 2, 3, 0.6), (0, 3, 1, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_result_is_empty_without_candidates(spark, rows):
    assert nearest_neighbours(
        embeddings(spark, rows), embeddings(spark, rows)
    ).isEmpty()
