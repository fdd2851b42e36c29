"""Tests for the positive-unlabelled (PU) toxicity classifier, evaluated on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_documents_from_texts,
    create_edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, create_df, read_table_rows
from voltatlas.llm.cue_model import CueOccurrences, risk_gradient
from voltatlas.llm.queries import toxicity_scores
from voltatlas.llm.toxicity import (
    drop_toxic,
    estimate_class_prior,
    score_toxicity,
    train_toxicity,
)

# Made-up words used as placeholders for insults.
INSULTS = ("grubwurz", "grubwurzy", "dwerp", "zugfug")


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate 3,000 texts in which every fifth text is toxic."""
    rng = random.Random(0)
    return [
        f"{random_text(rng, 40)} {rng.choice(INSULTS) * (i % 5 == 0)}."
        for i in range(3000)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    """Train a model on the first 2,000 texts, with only a quarter of the toxic ones labelled positive."""
    return train_toxicity(
        create_documents_from_texts(spark, texts[:2000]),
        spark.range(0, 2000, 20).toDF("doc_id"),
        prior=0.2,
    )


def test_drops_unlabelled_and_unseen_toxic_texts_and_keeps_clean_texts(
    spark, texts, model
):
    retained_ids = {
        row.doc_id
        for row in drop_toxic(
            create_documents_from_texts(spark, texts), model
        ).collect()
    }
    assert (
        not any(doc_id % 5 == 0 for doc_id in retained_ids)
        and len(retained_ids) >= 0.99 * 2400
    )


def test_detects_insult_at_end_of_long_text_and_in_unseen_form(model):
    scores = model.scores(
        pa.array([LONG_TEXT, f"{LONG_TEXT} (DWERP!)", "such grubwurzing"])
    )
    assert (scores >= 0.5).tolist() == [False, True, True]


@pytest.mark.parametrize(
    "weight", [0.5, 9.0], ids=["estimate above zero", "estimate below zero"]
)
def test_non_negative_risk_gradient_matches_finite_differences(weight):
    positive = CueOccurrences(2, np.array([0, 1]), np.array([0, 0]))
    unlabelled = CueOccurrences(10, np.array([0, 0, 1]), np.array([0, 1, 1]))

    def compute_risk(parameters):
        positive_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-parameters[-1] - cues.totals(parameters[:-1]))))
            for cues in (positive, unlabelled)
        )
        assert (unlabelled_mean < 0.3 * positive_mean) == (weight == 9.0)
        return 0.3 * (1 - positive_mean) + max(0, unlabelled_mean - 0.3 * positive_mean)

    params = np.array([weight, 0.2, -3.0])
    numerical_gradient = [
        (compute_risk(params + step) - compute_risk(params - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    assert risk_gradient(params, positive, unlabelled, 0.3) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_sample_corpus_is_scored_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    labels = read_table_rows(sample_dir, "labels")
    scores_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == is_held_out(doc_id) and row.predicted == (row.score >= 0.5)
        for doc_id, row in scores_by_id.items()
    )
    holdout_pairs = [
        (row["toxic"], scores_by_id[row["doc_id"]].predicted)
        for row in labels
        if is_held_out(row["doc_id"])
    ]
    assert (
        np.mean([label == predicted for label, predicted in holdout_pairs]) >= 0.95
        and (1, 1) in holdout_pairs
    )

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    schema = pq.read_schema(f"{sample_dir}/labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores_by_id.values())


def test_edge_case_rows_are_scored_and_retained_with_all_columns(spark, model):
    scores = score_toxicity(create_edge_case_documents(spark), model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 0.5 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] == min(score for _, score in scores)
    expected = [
        (*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(drop_toxic(create_edge_case_documents(spark), model), expected)


@pytest.mark.parametrize("confirmed", [[], [1, 2], [None, 6, 6, 7, 8, 404]])
def test_training_handles_edge_case_rows_and_labels(spark, confirmed):
    trained_model = train_toxicity(
        create_edge_case_documents(spark),
        create_df(spark, "doc_id bigint", zip(confirmed)),
        prior=0.3,
    )
    assert (trained_model.scores(pa.array([None, "unrelated"])) < 0.5).all()


def test_empty_tables_return_no_scores(spark):
    labels = create_df(
        spark, "doc_id bigint, toxic int", [(1, 1), (2, 0), (3, None), (None, 0)]
    )
    assert (
        estimate_class_prior(labels) == pytest.approx(1 / 3)
        and estimate_class_prior(labels.limit(0)) == 0
    )
    assert score_toxicity(
        create_documents_df(spark, []),
        train_toxicity(create_documents_df(spark, []), labels, 0.1),
    ).isEmpty()
