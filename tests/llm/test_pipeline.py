"""Integration tests for the corpus pipeline, running each stage on the previous stage's output."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, random_text, with_conflicting_columns
from tests.support import arrow_schema, assert_same_rows
from voltatlas.llm.corpus import SCHEMAS, read_corpus_table
from voltatlas.storage.scratch import materialize


def write_corpus(folder: Path, rows: list[tuple], labels: list[tuple]) -> str:
    tables = {
        "documents": [
            (doc_id, text, None, source, text and len(text) or None)
            for doc_id, text, source in rows
        ],
        "labels": [(doc_id, None, toxic) for doc_id, toxic in labels],
    }
    for name, table_rows in tables.items():
        schema = arrow_schema(SCHEMAS[name])
        records = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_pipeline_stages(spark, docs, data_dir: str) -> list[list]:
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def test_removes_injected_bad_data_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {doc_id: random_text(rng, 60) for doc_id in range(600)}
    # A nonsense word is used as a placeholder for a toxic term.
    toxic = {doc_id: f"{random_text(rng, 60)} grubwurz" for doc_id in range(600, 750)}
    article = "\n".join(random_text(rng, 1000) for _ in range(5))
    duplicates = {
        doc_id: article + " more" * (doc_id % 2) for doc_id in range(750, 780)
    }
    texts = (
        {
            doc_id: text + "\nAccept cookies" * (doc_id % 3 == 0)
            for doc_id, text in clean.items()
        }
        | toxic
        | duplicates
    )
    rows = [(doc_id, text, f"site{doc_id % 10}") for doc_id, text in texts.items()]
    data_dir = write_corpus(
        tmp_path, rows, [(doc_id, int(doc_id in toxic)) for doc_id in range(0, 780, 2)]
    )

    docs = read_corpus_table(spark, data_dir, "documents")
    non_toxic, line_deduped, near_deduped, mixed, pieces = run_pipeline_stages(
        spark, docs, data_dir
    )
    assert {row.doc_id for row in non_toxic} == {*clean, *duplicates}
    assert {row.doc_id: row.text for row in line_deduped} == clean | duplicates
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(row.doc_id for row in near_deduped) == [*clean, 750]
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(row.text.split())
    assert [
        word_counts[f"site{i}"] / word_counts["site3"] for i in (4, 5)
    ] == pytest.approx([2, 3], abs=0.1)
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert_same_rows(corpus_pipeline.run(spark, data_dir), pieces)


def test_line_dedup_removes_long_footer_from_short_pages_and_preserves_mirrors(
    spark, tmp_path
):
    # The pages and footer are synthetic.
    footer = "All rights reserved. Subscribe to our newsletter for more stories like this one."
    pages = {doc_id: f"Note {doc_id}" for doc_id in range(8)}
    mirrors = dict.fromkeys(
        range(8, 16), "A copied article.\n \t\r\n\nIts second paragraph."
    )
    texts = {
        doc_id: f"Menu\n{text}\n{footer}" for doc_id, text in pages.items()
    } | mirrors
    data_dir = write_corpus(
        tmp_path,
        [(doc_id, text, f"site{doc_id % 8}") for doc_id, text in texts.items()],
        [],
    )
    cleaned_df = corpus_pipeline.dedup_lines(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    expected = [(doc_id, text, len(text)) for doc_id, text in (pages | mirrors).items()]
    assert_same_rows(cleaned_df.select("doc_id", "text", "n_chars"), expected)


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    data_dir = write_corpus(
        tmp_path,
        EDGE_CASE_ROWS,
        [(1, 0), (2, None), (4, 1), (4, 1), (5, 0), (6, 0), (None, 0)],
    )
    docs = with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    result_df = stage(spark, docs, data_dir)
    counts_by_id = Counter(row.doc_id for row in result_df.collect())
    # Expected output row counts for the null text, duplicate row, duplicate id and null ids, in that order.
    expected = {
        "toxicity": [1, 2, 2, 2],
        "line_dedup": [1, 2, 2, 2],
        "simhash_near_dedup": [1, 1, 2, 1],
        "source_mixing": [0, 3, pytest.approx(3.5, abs=0.5), 3],
        "best_fit_packing": [1, 2, 2, 2],
    }
    assert [counts_by_id[doc_id] for doc_id in (1, 6, 8, None)] == expected[name]
    assert result_df.dtypes == docs.dtypes or stage is corpus_pipeline.STAGES[-1][1]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
