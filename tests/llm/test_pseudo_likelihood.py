"""Tests for the masked language model: normalization, bidirectional context and separating natural text from noise."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_documents_from_texts,
    create_edge_case_documents,
)
from tests.support import assert_same_rows, session_settings, read_table_rows
from voltatlas.llm import window_network as network
from voltatlas.llm.pseudo_likelihood import (
    MaskedModel,
    score_pseudo_likelihood,
    train_masked_model,
)
from voltatlas.llm.queries import pseudo_likelihood_scores
from voltatlas.llm.words import split_words
from voltatlas.operators.sizing import SMALL_INPUT_SETTING, TASK_ROWS_SETTING


def generate_synthetic_text(rng: random.Random, num_pairs: int) -> str:
    """Generate independently sampled word pairs in which each left word maps to a unique right word."""
    return " ".join(
        f"left{pair_id} right{pair_id}."
        for pair_id in rng.choices(range(20), k=num_pairs)
    )


def log_probabilities(model, text: str) -> np.ndarray:
    return network.log_probabilities(
        model.weights, *model.lay_out(split_words(pa.array([text])))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    return train_masked_model(
        create_documents_from_texts(
            spark, [generate_synthetic_text(rng, 200) for _ in range(600)]
        ),
        mask_rate=1.0,
    )


def test_tokenizes_words_and_punctuation_per_text():
    words = split_words(pa.array(["It's ÉTÉ,\tok", None, "ok", " ", "..x"]))
    assert words.spellings.take(words.codes).to_pylist() == [
        "it",
        "'",
        "s",
        "été",
        ",",
        "ok",
        "ok",
        ".",
        ".",
        "x",
    ]
    assert words.counts.tolist() == [6, 0, 1, 0, 3]


def test_token_probabilities_sum_to_one(model):
    windows = np.tile(np.int32([3, 1, 0, 4, 1]), (network.VOCABULARY_SIZE, 1))
    windows[:, 2] = np.arange(network.VOCABULARY_SIZE)
    log_probs = network.log_probabilities(
        model.weights, windows.ravel(), np.arange(2, windows.size, 5)
    )
    assert np.exp(log_probs.astype(np.float64)).sum() == pytest.approx(1, abs=1e-4)


def test_prediction_uses_bidirectional_context(model):
    log_probs = log_probabilities(model, generate_synthetic_text(random.Random(1), 100))
    assert np.exp(log_probs[0::3].mean()) > 0.5 and np.exp(log_probs[1::3].mean()) > 0.5


def test_every_position_is_a_training_target_by_default(spark):
    # Each synthetic word occurs once, and the vocabulary is small enough that each has its own last-digit bias row.
    docs = create_documents_from_texts(
        spark,
        [
            " ".join(f"w{doc_id}x{position}" for position in range(100))
            for doc_id in range(10)
        ],
    )
    untrained = train_masked_model(docs, epochs=0)
    trained = train_masked_model(docs)
    last_digit_rows = 1 + 32 + np.arange(1, 1001)
    assert (trained.weights.biases != untrained.weights.biases)[last_digit_rows].any(
        axis=1
    ).sum() == 1000


def test_held_out_text_has_lower_perplexity_than_shuffled_text_and_gibberish(
    spark, model
):
    rng = random.Random(2)
    held_out_text = generate_synthetic_text(rng, 50)
    texts = [
        held_out_text,
        " ".join(rng.sample(held_out_text.split(), 100)),
        "qzx vvvkj wqpz " * 30,
    ]
    scores = (
        score_pseudo_likelihood(create_documents_from_texts(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        5 * scores[0].pseudo_perplexity
        < scores[1].pseudo_perplexity
        < scores[2].pseudo_perplexity
    )
    assert scores[0].log_likelihood == pytest.approx(
        log_probabilities(model, held_out_text).sum(), rel=1e-4
    )
    assert scores[0].pseudo_perplexity == pytest.approx(
        math.exp(-scores[0].log_likelihood / 150)
    )


def test_out_of_vocabulary_words_are_scored_by_frequency(spark, large_input_plans):
    # Synthetic data: frequent words that fill the vocabulary, rare words, and anagrams of the rare words.
    frequent_text = " ".join(f"w{i}" for i in range(network.VOCABULARY_SIZE - 1))
    rare_texts = [
        "lantern Lantern",
        "lantern",
        "lantern" * 99,
        "lantern" * 99,
        "qzx QZX",
        "once",
    ]
    model = train_masked_model(
        create_documents_from_texts(spark, [frequent_text] * 4 + rare_texts), stages=1
    )
    eval_texts = ["lantern", "nretnal", "lantern" * 99, "nretnal" * 99]
    log_probs = [
        row.log_likelihood
        for row in sorted(
            score_pseudo_likelihood(
                create_documents_from_texts(spark, eval_texts), model
            ).collect()
        )
    ]
    assert log_probs[0] > log_probs[1] + 5 and log_probs[2] > log_probs[3] + 5
    assert log_probs[0] - log_probs[2] == pytest.approx(math.log(3 / 2))

    def score_leave_one_out(text):
        words, pseudocount = text.lower().split(), 2
        other_counts = Counter(" ".join(rare_texts).lower().split()) - Counter(words)
        spelling_probs = np.exp(model._spelling_log_probabilities(pa.array(words)))
        smoothed_probs = (
            [other_counts[word] for word in words] + pseudocount * spelling_probs
        ) / (other_counts.total() + pseudocount)
        return log_probabilities(model, text).sum() + np.log(smoothed_probs).sum()

    scores_df = score_pseudo_likelihood(
        create_documents_df(spark, [(None, text, "a") for text in rare_texts]),
        model,
        trained_on=True,
    )
    assert sorted(row.log_likelihood for row in scores_df.collect()) == pytest.approx(
        sorted(map(score_leave_one_out, rare_texts))
    )


def test_rare_words_use_salted_sort_merge_join_only_for_large_or_skewed_input(spark):
    # Synthetic words too long for the vocabulary: one shared by all 30 documents, one per pair and one per document.
    docs = create_documents_from_texts(
        spark,
        [
            f"{'a' * 41} {'b' * 41}{doc_id // 2} {'c' * 41}{doc_id}"
            for doc_id in range(30)
        ],
    )
    model = train_masked_model(docs, epochs=0)
    expected = score_pseudo_likelihood(docs, model, trained_on=True).collect()
    cases = [
        (TASK_ROWS_SETTING, "40", False),
        (TASK_ROWS_SETTING, "20", True),
        (SMALL_INPUT_SETTING, "0", True),
    ]
    for setting, limit, expect_salting in cases:
        with session_settings(
            spark, {setting: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            scores_df = score_pseudo_likelihood(docs, model, trained_on=True)
            plan = scores_df._jdf.queryExecution().executedPlan().toString()
            assert ("_slice" in plan, "ShuffledHashJoin" in plan) == (
                expect_salting,
                not expect_salting,
            )
            assert_same_rows(scores_df, expected)


def test_spelling_model_scores_only_distinct_rare_words(model, monkeypatch):
    scored_words = []

    def record_spellings(_, spellings):
        scored_words.extend(spellings.to_pylist())
        return np.zeros(len(spellings))

    monkeypatch.setattr(MaskedModel, "_spelling_log_probabilities", record_spellings)
    model.log_likelihoods(
        split_words(pa.array(["left1 Lantern right1.", "lantern left2"]))
    )
    assert scored_words == ["lantern"]


def test_context_windows_do_not_cross_document_boundaries(model):
    texts = ["left1", "right1", None, "left2 right2."]
    unbatched = [
        model.log_likelihoods(split_words(pa.array([text], pa.string())))[0]
        for text in texts
    ]
    assert model.log_likelihoods(split_words(pa.array(texts))) == pytest.approx(
        unbatched, abs=1e-5
    )


def test_scores_every_sample_document(spark, tiny_dir):
    scores = pseudo_likelihood_scores(spark, tiny_dir).collect()
    assert sorted(row.doc_id for row in scores) == sorted(
        row["doc_id"] for row in read_table_rows(tiny_dir, "documents")
    )
    assert all(1 < row.pseudo_perplexity < math.inf for row in scores)


def test_training_and_scoring_handle_edge_case_rows(spark):
    scores = score_pseudo_likelihood(
        create_edge_case_documents(spark),
        train_masked_model(create_edge_case_documents(spark)),
    ).collect()
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and max(row.n_tokens for row in scores) == 120_000
    )
    assert [row[1:] for row in scores if not row.n_tokens] == [(0, 0.0, None)] * 4
    assert all(-math.inf < row.log_likelihood < 0 for row in scores if row.n_tokens)


def test_model_trained_on_empty_corpus_can_score(spark):
    untrained = train_masked_model(create_documents_df(spark, []), stages=1)
    assert score_pseudo_likelihood(create_documents_df(spark, []), untrained).isEmpty()
    assert (
        -math.inf
        < untrained.log_likelihoods(split_words(pa.array(["some words"])))[0]
        < 0
    )
