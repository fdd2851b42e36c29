"""Tests for the command-line interface."""

import pytest

from tests.support import dying_before_commit, write_table
from voltatlas.cli import main
from voltatlas.jobs import JOBS


def test_lists_every_job_with_full_sentence_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert lines[::2] == [job.__name__ for job in JOBS]
    assert all(description.endswith(".") for description in lines[1::2])


def test_job_accepts_parameters_and_saves_result(spark, tiny_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "top_growth_districts",
                tiny_dir,
                "top=1",
                "--save",
                f"{tmp_path}/top",
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/top").selectExpr("max(rank_no)").first()[0] == 1
    )


@pytest.mark.parametrize("district", ["24", "null", '"quoted"'])
def test_string_parameters_are_not_coerced(spark, tmp_path, district):
    rows = [
        {"state": "vel", "district": name}
        for name in ("24", "null", '"quoted"', "quoted")
    ]
    data_dir = write_table(tmp_path, "scored_districts", rows)
    filter_args = "state=vel", f"district={district}"
    assert (
        main(
            [
                "run",
                "district_lookup",
                data_dir,
                *filter_args,
                "--save",
                f"{tmp_path}/o",
            ]
        )
        == 0
    )
    assert [row.district for row in spark.read.parquet(f"{tmp_path}/o").collect()] == [
        district
    ]


def test_parses_timestamp_list_parameter(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "landing_incremental_load",
                odd_dir,
                "runs=2026-02-01,null",
                "--save",
                f"{tmp_path}/o",
            ]
        )
        == 0
    )
    assert {row.run_no for row in spark.read.parquet(f"{tmp_path}/o").collect()} == {
        1,
        2,
    }


def test_unknown_parameter_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["run", "state_options", "anywhere", "colour=red"])
    assert "'colour'" in capsys.readouterr().err


def test_missing_input_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert main(["run", "state_options", str(tmp_path)]) == 1
    assert "predictions table" in caplog.text


def test_refresh_logs_each_stage_and_stops_at_first_failure(
    spark, odd_dir, tmp_path, caplog
):
    with dying_before_commit("stations"):
        assert main(["refresh", str(tmp_path), "--landing", odd_dir]) == 1
    assert (
        "bronze finished" in caplog.text
        and "silver failed" in caplog.text
        and "gold" not in caplog.text
    )


def test_new_files_are_loaded_once(spark, odd_dir, tmp_path, caplog):
    for expected in ("Loaded new files as run 1", "No new files"):
        assert main(["load-new", odd_dir, str(tmp_path)]) == 0
        assert caplog.messages[-1] == expected


def test_lake_is_updated_incrementally_and_queried_by_table_name(
    spark, odd_dir, tmp_path, capsys
):
    assert main(["sql", str(tmp_path)]) == 1
    for command in (
        ["refresh", str(tmp_path), "--landing", odd_dir],
        ["load-new", odd_dir, f"{tmp_path}/silver", "--revised"],
        ["update-gold", f"{tmp_path}/silver", f"{tmp_path}/gold"],
        [
            "sql",
            str(tmp_path),
            "SELECT state, total_sales FROM gold_market_inference WHERE state = '_new'",
        ],
    ):
        assert main(command) == 0
    assert "999" in capsys.readouterr().out
