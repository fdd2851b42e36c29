"""Tests for source mixing: targets versus a reference implementation, schedule balance and block assignment."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, create_df, session_settings, read_table_rows
from voltatlas.llm import mixing
from voltatlas.llm.ordering import uniform, with_exclusive_prefix_sum
from voltatlas.llm.queries import source_mix


def expected_source_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            key: (
                3 * size
                if key in capped
                else remaining * weights[key] / uncapped_weight
            )
            for key, size in sizes.items()
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def word_count(text: str | None) -> int:
    return len((text or "").encode().split())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Rows skewed to one source. 'tiny' hits its cap immediately, 'small' only after the excess is redistributed."""
    rng = random.Random(0)
    doc_counts = {"hot": 300, "plain": 80, None: 60, "small": 48, "tiny": 2}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (doc_id, random_text(rng, rng.randint(0, 60)), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def sizes(spark, rows):
    return mixing.compute_document_sizes(create_documents_df(spark, rows))


@pytest.fixture(scope="module")
def targets(sizes):
    return mixing.compute_source_targets(
        sizes, mixing.cyclic_weights(sizes, [1, 2, 3, 4])
    )


def test_exclusive_prefix_sum_matches_window_function(spark):
    input_df = spark.range(2000).selectExpr(
        "id", "nullif(least(id % 9, 3), 0) AS k", "id % 7 AS v"
    )
    preceding_window = (
        Window.partitionBy("k")
        .orderBy(uniform("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = input_df.withColumn(
        "s", F.zeroifnull(F.sum("v").over(preceding_window))
    )
    assert_same_rows(
        with_exclusive_prefix_sum(input_df, "s", F.col("v"), ["k"], uniform("id")),
        expected_df,
    )


def test_excess_is_redistributed_until_no_source_exceeds_cap(
    rows, sizes, large_input_plans
):
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += word_count(text)
    expected = expected_source_targets(
        word_counts, {"hot": 1, "plain": 2, "small": 3, "tiny": 4, None: 1}
    )
    assert word_counts.total() * 3 / 11 < expected["small"] == 3 * word_counts["small"]
    targets_df = mixing.compute_source_targets(
        sizes, mixing.cyclic_weights(sizes, [1, 2, 3, 4])
    )
    assert_same_rows(
        targets_df,
        [
            (source, word_counts[source], float(expected[source]))
            for source in word_counts
        ],
    )


def test_unweighted_sources_get_zero_target_even_if_caps_underfill_mix(spark, sizes):
    weights_df = create_df(
        spark,
        "source string, weight int",
        [("tiny", 1), ("tiny", 5), ("hot", 0), ("absent", 9)],
    )
    actual = mixing.compute_source_targets(sizes, weights_df).collect()
    assert all(
        target == (3 * size if source == "tiny" else 0)
        for source, size, target in actual
    )


def test_schedule_interleaves_sources_proportionally(spark):
    block_counts = {"a": 100_000, None: 30_001, "b": 777, "c": 1}
    targets_df = create_df(
        spark,
        "source string, target double",
        [(key, 10.0 * count - 3) for key, count in block_counts.items()],
    )
    slots = mixing.schedule_blocks(targets_df, block_words=10).toArrow().sort_by("slot")
    sources = np.array(slots["source"].to_pylist())
    block_indices = slots["block"].to_numpy()
    for source, count in block_counts.items():
        assert block_indices[sources == source].tolist() == list(range(count))
        assert np.abs(np.cumsum((sources == source) - count / len(slots))).max() < 6


def test_mix_fills_blocks_and_meets_targets_across_epochs(spark, rows, sizes, targets):
    spans = mixing.mix(sizes, targets, block_words=50).collect()
    words_by_slot = Counter()
    sampled_words = Counter()
    spans_by_source = defaultdict(list)
    for span in sorted(spans):
        assert (
            span.offset == words_by_slot[span.slot]
            and span.start == sampled_words[span.doc_id, span.epoch]
        )
        words_by_slot[span.slot] += span.length
        sampled_words[span.doc_id, span.epoch] += span.length
        spans_by_source[span.source].append(span)
    for source, _, target in targets.collect():
        source_spans = spans_by_source[source]
        assert sum(span.length for span in source_spans) == int(target + 0.5)
        assert all(
            words_by_slot[span.slot] == 50
            for span in source_spans
            if span.slot != source_spans[-1].slot
        )
        assert all(
            sampled_words[span.doc_id, span.epoch] == span.size
            for span in source_spans
            if span.doc_id != source_spans[-1].doc_id
        )
    epoch_orders = [
        [
            span.doc_id
            for span in spans_by_source["small"]
            if (span.epoch, span.start) == (epoch, 0)
        ]
        for epoch in (0, 1)
    ]
    assert (
        epoch_orders[0] != epoch_orders[1]
        and sorted(epoch_orders[0]) == sorted(epoch_orders[1]) != epoch_orders[0]
    )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = mixing.mix(
            mixing.compute_document_sizes(create_documents_df(spark, rows[::-1])),
            targets,
            block_words=50,
        )
        assert sorted(rerun_df.collect()) == sorted(spans)


def test_whole_document_sampling_is_within_one_document_of_target(
    spark, rows, sizes, targets
):
    mixed_rows = mixing.select_mixed_documents(
        create_documents_df(spark, rows), mixing.mix(sizes, targets)
    ).collect()
    assert (
        set(map(tuple, mixed_rows)) < set(rows)
        and max(Counter(mixed_rows).values()) == 3
    )
    for source, _, target in targets.collect():
        assert (
            abs(
                sum(word_count(row.text) for row in mixed_rows if row.source == source)
                - target
            )
            <= 31
        )


def test_sample_corpus_mix_matches_cyclic_weights(spark, sample_dir):
    input_rows = read_table_rows(sample_dir, "documents")
    actual = source_mix(spark, sample_dir).collect()
    word_counts, sampled_words = Counter(), Counter()
    for row in input_rows:
        word_counts[row["source"]] += word_count(row["text"])
    expected_targets = expected_source_targets(
        word_counts, {source: i % 3 + 1 for i, source in enumerate(sorted(word_counts))}
    )
    expected = [
        (
            row["doc_id"],
            word_count(row["text"]),
            word_counts[row["source"]],
            expected_targets[row["source"]],
        )
        for row in input_rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(expected_targets, abs=0.5)


def test_edge_case_rows_are_sized_once_and_mix_preserves_columns(spark):
    input_df = create_edge_case_documents(spark)
    sizes_df = mixing.compute_document_sizes(input_df)
    assert_same_rows(
        sizes_df.drop("key"),
        [
            (doc_id, source, word_count(text))
            for doc_id, text, source in set(EDGE_CASE_ROWS)
        ],
    )
    spans_df = mixing.mix(
        sizes_df,
        mixing.compute_source_targets(sizes_df, mixing.cyclic_weights(sizes_df, [1])),
    )
    mixed_df = mixing.select_mixed_documents(input_df, spans_df)
    assert mixed_df.columns == input_df.columns
    row_counts = Counter(tuple(row[:3]) for row in mixed_df.collect())
    assert all(
        row_counts[row] == 3 * (word_count(row[1]) > 0)
        for row in EDGE_CASE_ROWS
        if row[2] != "a"
    )


@pytest.mark.parametrize("given", [[], [(1, None, None)]])
def test_mix_is_empty_when_input_has_no_words(spark, given):
    sizes_df = mixing.compute_document_sizes(create_documents_df(spark, given))
    assert mixing.mix(
        sizes_df,
        mixing.compute_source_targets(sizes_df, mixing.cyclic_weights(sizes_df, [1])),
    ).isEmpty()
