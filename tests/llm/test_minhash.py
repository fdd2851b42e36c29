"""Tests for MinHash estimates, verified against the exact Jaccard similarity of shingle sets."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    random_text,
)
from tests.support import create_df, read_table_rows
from voltatlas.llm.minhash import MinHash, as_hex, fingerprint_documents
from voltatlas.llm.queries import document_fingerprints


def jaccard(a: str, b: str) -> float:
    shingles_a, shingles_b = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in (a.split(), b.split())
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def estimate_similarities(spark, pairs, minhash: MinHash) -> np.ndarray:
    similarity = minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    return (
        create_df(spark, "a string, b string", pairs)
        .select(similarity)
        .toArrow()[0]
        .to_numpy()
    )


@pytest.mark.parametrize("words", [12, 2000], ids=["mostly empty bins", "full bins"])
@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=1024, bits=1)], ids=["4 bits", "1 bit"]
)
def test_similarity_estimate_is_unbiased(spark, words, minhash):
    rng = random.Random(words)
    base_texts = [random_text(rng, rng.randint(words, 2 * words)) for _ in range(150)]
    pairs = [
        (text, f"{text} {random_text(rng, rng.randint(1, 2 * words))}")
        for text in base_texts
    ]
    errors = estimate_similarities(spark, pairs, minhash) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045


def test_short_unrelated_texts_have_low_similarity(spark):
    pairs = [(f"a{i}", f"b{i}") for i in range(300)] + [
        ("", "a"),
        ("a b c d e", "e d c b a"),
    ]
    assert estimate_similarities(spark, pairs, MinHash()).max() < 0.1


def test_long_text_is_not_truncated(spark):
    pair = LONG_TEXT, f"{LONG_TEXT} {random_text(random.Random(0), 10_000)}"
    assert estimate_similarities(spark, [pair], MinHash())[0] == pytest.approx(
        jaccard(*pair), abs=0.1
    )


def test_densify_preserves_filled_bins_and_is_batch_independent():
    minhash = MinHash()
    texts = ["a", None, random_text(random.Random(1), 100), "b, c d-d e f g."]
    minima = minhash.bin_minima(pa.array(texts))
    dense = minhash.densify(minima)
    is_filled = minima != 2**64 - 1
    assert (
        is_filled.sum(axis=1)[[0, 1, 3]].tolist() == [1, 1, 2]
        and (dense[is_filled] == minima[is_filled]).all()
    )
    unbatched = [
        minhash.densify(minhash.bin_minima(pa.array([text], pa.string())))[0]
        for text in texts
    ]
    assert (dense == unbatched).all()


def test_near_duplicates_require_high_shingle_overlap(spark):
    minhash = MinHash()
    text = random_text(random.Random(2), 400)
    pairs_df = create_df(
        spark, "b string", [(f"{text} more",), (text[:800],)]
    ).withColumn("a", F.lit(text))
    result_df = pairs_df.select(
        minhash.near_duplicates(minhash.fingerprint("a"), minhash.fingerprint("b"))
    )
    assert [is_near_duplicate for (is_near_duplicate,) in result_df.collect()] == [
        True,
        False,
    ]


def test_identical_sample_texts_have_identical_fingerprints(spark, tiny_dir):
    fingerprints = dict(document_fingerprints(spark, tiny_dir).collect())
    rows = read_table_rows(tiny_dir, "documents")
    assert (
        len({(row["text"], fingerprints[row["doc_id"]]) for row in rows})
        == len({row["text"] for row in rows})
        < len(rows)
    )


def test_fingerprints_every_edge_case_row(spark):
    rows = (
        fingerprint_documents(create_edge_case_documents(spark), MinHash())
        .select("doc_id", as_hex("fingerprint"))
        .collect()
    )
    fingerprints = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        len(bytes.fromhex(value)) == 128 for _, value in rows
    )
    assert (
        fingerprints[1]
        == fingerprints[2]
        == fingerprints[3]
        != fingerprints[4]
        != fingerprints[6]
        == fingerprints[7]
    )
    assert fingerprint_documents(create_documents_df(spark, []), MinHash()).isEmpty()


def test_rejects_fingerprint_size_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        MinHash(bins=100, bits=1)
