"""Tests for SimHash fingerprints, vantage-point tree search and grouping against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_documents_from_texts,
    create_edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, create_df, read_table_rows
from voltatlas.llm.hamming_search import find_close_pairs
from voltatlas.llm.queries import simhash_groups
from voltatlas.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from voltatlas.llm.vantage_tree import build_tree


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.uint64(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(
    points: np.ndarray, max_distance: int
) -> list[tuple[int, int]]:
    points = np.sort(points.view(np.int64))
    a, b = np.nonzero(
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= max_distance
    )
    return list(zip(points[a[a < b]].tolist(), points[b[a < b]].tolist(), strict=True))


def generate_edge_case_points(seed: int) -> np.ndarray:
    """Generate random 64-bit points, chains of near neighbours, and dense clusters around all zeros and all ones."""
    rng, points = random.Random(seed), []
    for _ in range(300):
        points.append(rng.getrandbits(64))
        for _ in range(rng.randint(0, 5)):
            points.append(
                points[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    cluster = [
        sum(1 << bit for bit in bits)
        for size in range(4)
        for bits in combinations(range(0, 64, 6), size)
    ]
    return np.unique(
        np.uint64([*points, *cluster, *(2**64 - 1 - point for point in cluster)])
    )


@pytest.mark.parametrize(
    "text",
    [text for _, text, _ in EDGE_CASE_ROWS if text is not None],
    ids=lambda text: text[:8],
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4, 7])
def test_two_tree_search_finds_every_pair_exactly_once(max_distance):
    points = generate_edge_case_points(max_distance)
    matches = [
        build_tree(points, half, 4).partners(
            points, np.zeros_like(points), max_distance
        )
        for half in (0, 1)
    ]
    pairs = np.sort(np.concatenate(matches, axis=1).view(np.int64), axis=0).T.tolist()
    assert sorted(map(tuple, pairs)) == brute_force_close_pairs(points, max_distance)


def test_triangle_inequality_prunes_nearly_all_leaves():
    points = np.unique(np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64))
    tree = build_tree(points, 0, 16)
    queries = points[::100]
    num_comparisons = sum(
        tree.size[leaf].sum()
        for _, leaf, _ in tree.route(queries, np.zeros_like(queries), 3)
    )
    assert num_comparisons / len(queries) < 200


@pytest.mark.parametrize("shard_rows", [5, 100, 10_000])
def test_overlapping_shards_do_not_drop_or_duplicate_pairs(spark, shard_rows):
    points = generate_edge_case_points(1)
    pairs = find_close_pairs(
        create_df(spark, "fingerprint bigint", zip(points.view(np.int64).tolist())),
        3,
        shard_rows,
    )
    assert_same_rows(
        pairs.selectExpr("least(a, b)", "greatest(a, b)"),
        brute_force_close_pairs(points, 3),
    )


def test_spanning_mode_connects_dense_cluster_without_emitting_all_pairs(spark):
    edges = find_close_pairs(
        spark.range(4096).toDF("fingerprint"), 3, spanning=True
    ).collect()
    assert len(edges) < 2 * 4096
    assert len(set(brute_force.components(range(4096), edges).values())) == 1


def test_groups_match_brute_force_connected_components(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    groups = brute_force.components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", min(groups[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(simhash_groups(spark, sample_dir), expected)


def test_near_duplicates_are_grouped_transitively(spark):
    words = random_text(random.Random(3), 3000).split()
    texts = [" ".join(words[start : start + 2000]) for start in range(0, 600, 4)]
    fingerprints = [fingerprint(text.encode()) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = {
        doc_id: min(group)
        for doc_id, group in brute_force.components(range(len(texts)), edges).items()
    }
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 3
        for doc_id, component_id in component_ids.items()
    )
    assert_same_rows(
        near_duplicate_groups(create_documents_from_texts(spark, texts)).drop(
            "fingerprint"
        ),
        component_ids.items(),
    )


def test_edge_case_rows_are_grouped_by_their_own_text(spark):
    groups = near_duplicate_groups(create_edge_case_documents(spark)).select(
        "doc_id", "component_id"
    )
    component_ids = [1, 1, 1, 4, 5, 6, 6, 6, 8, 8, None, 1, -(2**63), 2**63 - 1]
    assert_same_rows(
        groups,
        [
            (row[0], component_id)
            for row, component_id in zip(EDGE_CASE_ROWS, component_ids, strict=True)
        ],
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    expected = [
        (*EDGE_CASE_ROWS[i], *["extra"] * len(CONFLICTING_COLUMN_NAMES))
        for i in (0, 3, 4, 5, 8, 9, 10, 12, 13)
    ]
    assert_same_rows(drop_near_duplicates(create_edge_case_documents(spark)), expected)


def test_skewed_group_is_deduplicated_to_one_row(spark, large_input_plans):
    rng = random.Random(2)
    original = random_text(rng, 5000)
    texts = [
        f"{original} {i % 7}" if i % 3 == 1 else random_text(rng, 50) for i in range(90)
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_from_texts(spark, texts), shard_rows=30
    ).select("doc_id")
    assert_same_rows(deduplicated_df, [(i,) for i in range(90) if i % 3 != 1 or i == 1])


def test_grouping_preserves_all_rows_of_large_duplicate_group(spark, large_input_plans):
    rng = random.Random(3)
    rows = [
        *[(None, "one text again", "a")] * 60,
        (7, "One text again", "b"),
        (8, random_text(rng, 50), "b"),
    ]
    groups = near_duplicate_groups(create_documents_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups, [*[(None, 7)] * 60, (7, 7), (8, 8)])


def test_texts_are_shuffled_once(spark, large_input_plans, capsys):
    drop_near_duplicates(create_documents_from_texts(spark, ["a", "b"])).explain(
        "formatted"
    )
    assert len(re.findall(r"Exchange\nInput .*\brow#", capsys.readouterr().out)) == 1


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
