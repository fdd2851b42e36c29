"""Tests for the corpus operators' command-line interface."""

from tests.support import assert_same_rows
from voltatlas.llm.__main__ import main
from voltatlas.llm.queries import document_fingerprints


def test_runs_named_query_and_writes_parquet(spark, tiny_dir, tmp_path):
    main(["document_fingerprints", tiny_dir, f"{tmp_path}/result"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), document_fingerprints(spark, tiny_dir)
    )
