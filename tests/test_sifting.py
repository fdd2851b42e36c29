"""Prefiltering keeps unmatched rows out of shuffles and gives the same results as unfiltered joins."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, write_table
from tests.test_worked_examples import AUGUST, JUNE, records
from voltatlas.operators import sifting
from voltatlas.operators.copies import deduplicate_by_key
from voltatlas.operators.keyed import upsert_by_key, with_upsert_outcome
from voltatlas.plans.deliveries.stations import station_site_upsert
from voltatlas.storage.scratch import materialize

pytestmark = pytest.mark.usefixtures("large_input_plans")


def count_shuffled_rows(df, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles whose schema includes ``column``."""

    def count_in_subtree(plan) -> int:
        if plan.nodeName().endswith("QueryStage"):
            return count_in_subtree(plan.plan())
        shuffles_column = (
            plan.nodeName() == "Exchange" and column in plan.schema().fieldNames()
        )
        rows_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        children = plan.children()
        return rows_written + sum(
            count_in_subtree(children.apply(index)) for index in range(children.size())
        )

    df.toArrow()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize("most_words", [1, 2**20])
def test_split_preserves_all_rows_without_false_negatives(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(sifting, "_MOST_WORDS", most_words)
    matching_rows = [
        (1, -0.0),
        (2, math.nan),
        (None, None),
        *[(i, 0.5) for i in range(200)],
    ]
    df = create_df(
        spark,
        "k int, x double",
        [*matching_rows, *matching_rows, *[(i, 1.5) for i in range(500)]],
    )
    keys_df = create_df(spark, "k bigint, x double", [(1, 0.0), *matching_rows[1:]])
    candidates_df, unmatched_df = sifting.split_by_candidate_keys(
        df, keys_df, ["k", "x"]
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.filter("x IS DISTINCT FROM 1.5").isEmpty()
    assert_same_rows(
        sifting.split_by_candidate_keys(df, keys_df.limit(0), ["k", "x"])[1], df
    )


def test_upsert_shuffles_few_unchanged_rows(spark):
    target_df = materialize(
        spark.range(1_000_000).selectExpr("nullif(id, 1) AS k", "'old' AS v")
    )
    merged_df, _ = upsert_by_key(
        target_df,
        spark.range(0, 1_000_004, 4).selectExpr("id AS k", "'new' AS v"),
        ["k"],
    )
    assert 250_000 <= count_shuffled_rows(merged_df, "v") < 265_000
    counts_df = merged_df.groupBy("v", F.col("k") % 4 == 0).count()
    assert_same_rows(
        counts_df, [("new", True, 250_001), ("old", False, 749_999), ("old", None, 1)]
    )


def test_upsert_outcomes_are_evaluated_lazily(spark):
    target_df, updates_df = (
        create_df(spark, "k string", zip(keys))
        for keys in (["a", "b", None], ["a", "", None])
    )
    merged_df, outcomes_df = upsert_by_key(target_df, updates_df, ["k"])
    report_df = with_upsert_outcome(merged_df, outcomes_df)
    assert set(report_df.inputFiles()) == {
        *merged_df.inputFiles(),
        *outcomes_df.inputFiles(),
    }
    assert_same_rows(
        report_df,
        [("a", "updated"), ("b", "kept"), ("", "inserted"), *[(None, "kept")] * 2],
    )


def test_deduplication_avoids_shuffling_unique_rows(spark):
    unique_df = spark.range(20_000).selectExpr("id", "hex(id) AS v")
    deduplicated_df = deduplicate_by_key(
        materialize(unique_df.union(unique_df.filter("id % 100 = 0"))), "id"
    )
    assert 200 <= count_shuffled_rows(deduplicated_df, "v") < 1000
    assert_same_rows(deduplicated_df, unique_df)


def test_site_upsert_keeps_latest_chargers_for_single_and_repeated_exports(
    spark, tmp_path
):
    columns = "row_id operators lat lon total_connector"
    june_rows = [
        (1, "zap", "1", "2", "1"),
        *[(2, "zap", "3", "4", "2")] * 2,
        (3, "zap", "3", "4", "2"),
    ]
    listings = [
        *records(columns, *june_rows, exported_at=JUNE, received_at=AUGUST),
        *records(
            columns, (4, "zap", "1", "2", "7"), exported_at=AUGUST, received_at=AUGUST
        ),
    ]
    write_table(tmp_path, "stations", [])
    merged_df = station_site_upsert(
        spark, write_table(tmp_path, "station_rows", listings)
    )
    assert_same_rows(
        merged_df.select("lat", "total_connector"), [(1.0, 7), (3.0, 2), (3.0, 2)]
    )
