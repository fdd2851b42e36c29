"""Test datasets, table publishing and scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, dying_before_commit, create_df
from voltatlas.concurrency import run_concurrently
from voltatlas.storage import datasets, files, scratch
from voltatlas.storage.catalog import Table, build_control_report, publish, register
from voltatlas.storage.datasets import Dataset, MissingTableError, all_or_nothing
from voltatlas.streaming.current import MergeOnReadTable

COLUMNS = "n int, year int"


@pytest.fixture
def dataset(spark, tmp_path) -> Dataset:
    return Dataset(spark, f"{tmp_path}/it's a set", ("year",))


def test_read_before_first_write_raises_missing_table_error(dataset):
    assert not dataset.exists()
    with pytest.raises(MissingTableError):
        dataset.read()


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, 2025), (1, 2025), (2, None)]])
def test_round_trip_preserves_rows_and_schema(spark, dataset, rows):
    dataset.replace(create_df(spark, COLUMNS, [(9, 1999)]))
    dataset.replace(create_df(spark, COLUMNS, rows))
    assert dataset.read().dtypes == [("n", "int"), ("year", "int")]
    assert_same_rows(dataset.read(), rows)
    assert dataset.superseded_folders() == [f"{dataset.path}/dataset_version=1"]


def test_failed_write_preserves_existing_rows(spark, dataset):
    dataset.replace(create_df(spark, COLUMNS, [(1, 2025), (2, 2026)]))
    with pytest.raises(Exception, match="stopped"):
        dataset.replace(
            dataset.read().withColumn(
                "n", F.expr("if(n = 2, raise_error('stopped'), 7)")
            )
        )
    assert_same_rows(dataset.read(), [(1, 2025), (2, 2026)])
    assert_same_rows(dataset.replace(dataset.read().filter("n = 1")), [(1, 2025)])


def test_append_merges_schemas_and_is_idempotent(spark, dataset):
    dataset.append(create_df(spark, COLUMNS, [(1, 2025)]), 0)
    dataset.append(create_df(spark, "year int, m int", [(2026, 3)]), 1)
    dataset.append(create_df(spark, "year int, m int", [(2026, 3)]), 1)
    assert_same_rows(
        dataset.read().select("n", "m", "year"), [(1, None, 2025), (None, 3, 2026)]
    )


def test_many_appends_are_compacted_without_listing_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(datasets, "_MERGED_AT_ONCE", 3)
    dataset = Dataset(spark, f"{tmp_path}/set")
    for batch_id in range(20):
        for _ in range(2):
            dataset.append(
                spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
            )
        monkeypatch.delattr(files, "numbered_entries", raising=False)
    assert sorted(dataset.contents().parts.values()) == [1, 1, 9, 9]
    assert_same_rows(dataset.read(), zip(range(20)))


def test_multi_dataset_writes_commit_atomically(spark, tmp_path):
    def write_batch(batch_id):
        with all_or_nothing(spark, str(tmp_path)) as commit_marker:
            for name in "ab":
                Dataset(spark, f"{tmp_path}/{name}", seal=commit_marker).append(
                    create_df(spark, "n int", [(batch_id,)]), batch_id
                )

    write_batch(1)
    with dying_before_commit("b"), pytest.raises(OSError):
        write_batch(2)
    write_batch(3)
    for name in "ab":
        assert_same_rows(Dataset(spark, f"{tmp_path}/{name}").read(), [(1,), (3,)])


def test_replaces_partitions_of_appended_dataset(spark, dataset):
    dataset.append(create_df(spark, COLUMNS, [(1, 2025), (2, 2026)]), 0)
    dataset.append(create_df(spark, COLUMNS, [(3, None), (4, 2026)]), 1)
    dataset.replace_partitions(create_df(spark, COLUMNS, [(5, 2026)]))
    dataset.replace_partitions(create_df(spark, COLUMNS, []))
    assert_same_rows(dataset.read(), [(1, 2025), (3, None), (5, 2026)])


def test_republishing_replaces_rows_and_schema(spark, tmp_path, dataset):
    table = Table("published_twice", "it's a set", "n", ("year",))
    dataset.replace(create_df(spark, COLUMNS, [(1, 2025)]))
    publish(spark, str(tmp_path), [table])
    dataset.append(
        create_df(spark, "n int, m int, year int", [(2, 3, None)]).toDF(
            "n", "L.P.G. (`a`)", "year"
        ),
        1,
    )
    assert_same_rows(spark.table(table.name), [(1, 2025)])
    publish(spark, str(tmp_path), [table])
    assert_same_rows(spark.table(table.name), [(1, None, 2025), (2, 3, None)])
    assert_same_rows(
        build_control_report(spark, [table]), [("published_twice", 2, 3, 3)]
    )
    assert not spark.catalog.listTables(pattern="*_draft_*")


@pytest.mark.parametrize("failing", ["second_draft_.* RENAME", "CREATE TABLE second"])
def test_failed_swap_rolls_back_all_tables(spark, tmp_path, monkeypatch, failing):
    tables = [Table(name, name, "n") for name in ("first", "second")]
    original_sql = spark.sql

    def write_and_publish(value):
        for table in tables:
            table.dataset(spark, str(tmp_path)).replace(
                create_df(spark, "n int", [(value,)])
            )
        publish(spark, str(tmp_path), tables)

    def run_sql_with_injected_failure(statement):
        if re.search(failing, statement):
            raise OSError("made-up outage")
        return original_sql(statement)

    write_and_publish(1)
    with monkeypatch.context() as patches, pytest.raises(OSError):
        patches.setattr(spark, "sql", run_sql_with_injected_failure)
        write_and_publish(2)
    for _ in range(2):
        assert_same_rows(
            build_control_report(spark, tables),
            [("first", 1, 1, 1), ("second", 1, 1, 1)],
        )
        assert not spark.catalog.listTables(pattern="*_draft_*|*_earlier_*")
        register(spark, str(tmp_path), tables)


def test_merge_on_read_table_is_correct_after_compaction_and_replay(spark, tmp_path):
    table = MergeOnReadTable(Dataset(spark, str(tmp_path)), ["k"], compact_after=2)
    batches = [[("a", 1), (None, 1), ("c", 1)], [("a", None)], [(None, 3)]]
    for batch_id in (0, 1, 2, 2):
        table.upsert(create_df(spark, "k string, v int", batches[batch_id]), batch_id)
    assert len(table.dataset.folders()) == 1
    assert_same_rows(table.read(), [("a", None), (None, 3), ("c", 1)])


def test_staged_data_is_written_to_checkpoint_dir_and_removed_on_exit(spark):
    with scratch.staged(spark.range(3)) as df:
        path = Path(urlparse(df.inputFiles()[0]).path)
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and df.count() == 3
        )
    assert not path.parent.exists()


def test_cleanup_removes_data_materialized_by_worker_threads(spark):
    with scratch.cleaned_up():
        (df,) = run_concurrently(spark, lambda: scratch.materialize(spark.range(3)))
        path = Path(urlparse(df.inputFiles()[0]).path)
        assert path.exists()
    assert not path.parent.exists() and scratch.materialize(spark.range(3)).count() == 3


def test_cluster_session_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    scratch._create_local_temp_dir.cache_clear()
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        scratch.get_scratch_root(session)
        == scratch.get_scratch_root(session)
        == str(*tmp_path.iterdir())
    )


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
