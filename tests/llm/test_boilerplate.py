"""Tests for cross-site boilerplate removal, verified against exact counts."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows
from voltatlas.llm.boilerplate import remove_boilerplate, find_cross_site_lines
from voltatlas.llm.queries import boilerplate_free_texts


def test_sample_documents_match_reference_sql(spark, sample_dir):
    cleaned_df = boilerplate_free_texts(spark, sample_dir)
    assert_matches_sql(cleaned_df, sample_dir, "boilerplate_free_texts")
    assert not cleaned_df.filter("lines_removed > 0").isEmpty()


@pytest.mark.parametrize("sketch_bits", [4, 10])
def test_site_threshold_is_exact_despite_hll_error(spark, sketch_bits):
    line_sites_df = spark.range(1, 700).selectExpr(
        "id AS line", "explode(sequence(1, id)) AS site"
    )
    occurrences_df = line_sites_df.union(line_sites_df).withColumn(
        "site", F.xxhash64("line", "site")
    )
    estimates_df = occurrences_df.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("n")
    )
    assert not estimates_df.filter("(n >= 400) != (line >= 400)").isEmpty()
    assert_same_rows(
        find_cross_site_lines(occurrences_df, 400, sketch_bits), zip(range(400, 700))
    )


def test_threshold_counts_distinct_sites(spark, large_input_plans):
    # The URLs are synthetic.
    rows = [
        *[
            (i, "house slogan\nhouse slogan", f"https://one.example/{i}")
            for i in range(30)
        ],
        *[
            (30 + i, f"Log in\nstory {i}\n\nLog in", f"https://site{i}.example")
            for i in range(3)
        ],
    ]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, rows),
        F.try_parse_url("source", F.lit("HOST")),
        min_sites=3,
    )
    expected = [("house slogan\nhouse slogan", 0)] * 30 + [
        (f"story {i}\n", 2) for i in range(3)
    ]
    assert_same_rows(cleaned_df.select("text", "lines_removed"), expected)


def test_keep_mirrors_preserves_mirrored_documents(spark):
    article = "A long paragraph that every site has copied.\nMenu"
    rows = [
        (1, article, "a"),
        (2, article, "b"),
        (3, "Some words of its own.\nMenu", "b"),
    ]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, rows), min_sites=2, keep_mirrors=True
    )
    assert_same_rows(
        cleaned_df.drop("source"),
        [(1, article, 0), (2, article, 0), (3, "Some words of its own.", 1)],
    )


def test_large_documents_keep_only_site_specific_lines(spark):
    def build_lines(site):
        return [
            f"{site} {i}" if i % 1000 == 7 else f"shared {i}" for i in range(150_000)
        ]

    rows = [
        (doc_id, "\n".join(build_lines(site)), site) for doc_id, site in enumerate("ab")
    ]
    cleaned_df = remove_boilerplate(create_documents_df(spark, rows), min_sites=2)
    expected = [("\n".join(build_lines(site)[7::1000]), 149_850) for site in "ab"]
    assert_same_rows(cleaned_df.select("text", "lines_removed"), expected)


def test_preserves_edge_case_rows_and_columns(spark):
    expected_changes = {
        (None, "Menu", None): ("", 1),
        (None, " Menu\t\r\n \nmenu", None): (" \nmenu", 1),
        (8, f"Menu\n{LONG_TEXT}\nMenu", "a"): (LONG_TEXT, 2),
        (9, "Menu\nkept", "b"): ("kept", 1),
    }
    rows = [*EDGE_CASE_ROWS, *expected_changes, (9, "Menu\nkept", "b")]
    input_df = with_conflicting_columns(
        create_documents_df(spark, rows).withColumn("lines_removed", F.lit("old"))
    )
    cleaned_df = remove_boilerplate(input_df, min_sites=3)
    outcomes = [expected_changes.get(row, (row[1], 0)) for row in rows]
    extra_values = ["extra"] * len(CONFLICTING_COLUMN_NAMES)
    expected = [
        (row[0], text, row[2], num_removed, *extra_values)
        for row, (text, num_removed) in zip(rows, outcomes, strict=True)
    ]
    assert cleaned_df.columns == input_df.columns
    assert_same_rows(cleaned_df, expected)
    assert remove_boilerplate(create_documents_df(spark, [])).isEmpty()
