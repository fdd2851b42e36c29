"""A gold refresh computes shared intermediate results once and counts edge-case rows as separate passes would."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, create_df, session_settings
from voltatlas.operators.keyed import upsert_by_key
from voltatlas.operators.sizing import TASK_ROWS_SETTING
from voltatlas.sources.tables import read_table
from voltatlas.storage.scratch import materialize

REGISTRATIONS_SCHEMA = (
    "state string, district string, data_year int, pure_ev int, total_sales int"
)


def scanned_files(plan):
    """Yield the set of input files for each scan in a logical plan and its subqueries."""
    if plan.nodeName() == "LogicalRelation":
        yield set(plan.relation().inputFiles())
    for subplans in (plan.children(), plan.subqueries()):
        for index in range(subplans.size()):
            yield from scanned_files(subplans.apply(index))


@pytest.fixture
def scans_of(monkeypatch):
    """Return a function that counts the scans of a table across all Parquet writes so far."""
    scans = []
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer, *args, **kwargs):
        scans.extend(scanned_files(writer._df._jdf.queryExecution().analyzed()))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
    return lambda df: scans.count(set(df.inputFiles()))


def registrations(spark, rows):
    return create_df(spark, REGISTRATIONS_SCHEMA, rows).selectExpr(
        "*", "0 AS electric_bov", "'a.xlsx' AS source_file"
    )


def test_upsert_of_small_batch_does_not_trigger_count(spark):
    target_df = materialize(
        spark.range(200).selectExpr("nullif(id, 0) AS k", "'old' AS v")
    )
    updates_df = materialize(
        create_df(spark, "k bigint, v string", [(1, "new"), (1, "new"), (None, "new")])
    )
    count_patch = patch.object(
        type(target_df), "count", autospec=True, side_effect=type(target_df).count
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}), count_patch as mock_count:
        merged_df, _ = upsert_by_key(target_df, updates_df, ["k"])
    assert_same_rows(merged_df.groupBy("v").count(), [("old", 199), ("new", 3)])
    mock_count.assert_not_called()
