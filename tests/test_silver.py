"""Test full and incremental loads against a pure-Python parse of the same workbooks."""

from datetime import UTC, datetime

import pytest

from tests.odd_tables import landing_files
from tests.support import (
    assert_same_rows,
    dying_before_commit,
    read_table_rows,
    write_table,
)
from tests.workbooks import (
    expected_loads,
    expected_rows,
    make_landing_file,
    build_registration_workbook,
)
from voltatlas.plans.market.totals import fuel_mix
from voltatlas.plans.silver.cleaning import REGISTRATION_COLUMNS
from voltatlas.plans.silver.incremental import landing_incremental_load, load_new_files
from voltatlas.plans.silver.loads import silver_registrations_load, silver_stations_load
from voltatlas.plans.silver.tables import SILVER_REGISTRATIONS, SILVER_STATIONS

APRIL = datetime(2026, 4, 1, tzinfo=UTC)


def assert_silver_matches_files(spark, silver_dir, files):
    registrations_df = SILVER_REGISTRATIONS.dataset(spark, silver_dir).read()
    assert_same_rows(
        registrations_df.select(*REGISTRATION_COLUMNS),
        expected_rows(files, "registrations"),
    )
    assert_same_rows(
        SILVER_STATIONS.dataset(spark, silver_dir).read(),
        expected_rows(files, "stations"),
    )


def test_merges_class_columns_by_header_and_partitions_by_year(
    spark, odd_dir, tmp_path
):
    silver_registrations_load(spark, odd_dir, str(tmp_path))
    wide_df = SILVER_REGISTRATIONS.dataset(spark, str(tmp_path)).read()
    classes_df = wide_df.filter("district IN ('dor', 'total')").select(
        "district",
        "pure_ev",
        "electric_bov",
        "`L.P.G.`",
        "STATE_class",
        "CLASS 3",
        "CLASS 36",
    )
    assert_same_rows(
        classes_df.distinct(),
        [("dor", None, 3, 2, 6, None, 0), ("total", 5, 5, None, None, 1, 1)],
    )
    assert len(list(tmp_path.glob("registrations/*/data_year=*"))) == 7
    mix_df = (
        fuel_mix(spark, str(tmp_path))
        .filter("state = 'dor' AND vehicles > 0")
        .select("class_name", "vehicles")
    )
    assert_same_rows(mix_df, [("L.P.G.", 2), ("electric_bov", 3), ("STATE_class", 6)])


def test_incremental_loads_match_full_load(spark, data_dir, tmp_path):
    files = read_table_rows(data_dir, "landing_files")
    run_by_path = {
        file["file_path"]: 1 if file["modified_at"] < APRIL else 2 for file in files
    }
    expected = [
        (
            path,
            family,
            run_by_path[path],
            "skipped" if rows is None else "loaded",
            len(rows or []),
        )
        for family, loads in expected_loads(files).items()
        for path, rows in loads.items()
    ]
    assert_same_rows(landing_incremental_load(spark, data_dir, str(tmp_path)), expected)
    assert_silver_matches_files(spark, str(tmp_path), files)


def test_empty_first_run_still_increments_run_number(spark, tmp_path):
    late_files = [file for file in landing_files() if file["modified_at"] >= APRIL]
    ledger_df = landing_incremental_load(
        spark, write_table(tmp_path, "landing_files", late_files)
    )
    assert_same_rows(ledger_df.select("run_no").distinct(), [(2,)])


@pytest.mark.parametrize("dataset", ["stations", "file_ledger"])
def test_failed_incremental_load_can_be_retried(spark, odd_dir, tmp_path, dataset):
    silver_dir = str(tmp_path)
    load_new_files(spark, odd_dir, silver_dir, APRIL)
    with dying_before_commit(dataset), pytest.raises(OSError):
        load_new_files(spark, odd_dir, silver_dir, datetime(2026, 6, 1, tzinfo=UTC))
    assert load_new_files(spark, odd_dir, silver_dir) == 2
    assert load_new_files(spark, odd_dir, silver_dir) is None
    assert_silver_matches_files(spark, silver_dir, landing_files())


def test_failed_full_load_leaves_silver_unchanged(spark, odd_dir, tmp_path):
    silver_dir = str(tmp_path)
    load_new_files(spark, odd_dir, silver_dir, APRIL)
    with dying_before_commit("file_ledger"), pytest.raises(OSError):
        silver_stations_load(spark, odd_dir, silver_dir)
    assert_silver_matches_files(
        spark,
        silver_dir,
        [file for file in landing_files() if file["modified_at"] < APRIL],
    )
    load_new_files(spark, odd_dir, silver_dir)
    assert_silver_matches_files(spark, silver_dir, landing_files())


def test_hundreds_of_classes_over_two_runs_get_one_column_each(spark, tmp_path):
    def make_file(file_index):
        header = [
            "S No",
            "Office",
            *[f"FUEL {(36 * file_index + offset) % 600}" for offset in range(36)],
            "TOTAL",
        ]
        content = build_registration_workbook([1, "tarn", *[1] * 36, 36], header=header)
        return make_landing_file(
            f"States/Vel/part{chr(97 + file_index)} 2024.xlsx",
            content,
            month=1 if file_index < 15 else 5,
        )

    landing_incremental_load(
        spark,
        write_table(tmp_path, "landing_files", map(make_file, range(18))),
        f"{tmp_path}/silver",
    )
    mix_df = fuel_mix(spark, f"{tmp_path}/silver").select("class_name", "vehicles")
    assert_same_rows(mix_df, [(f"FUEL {i}", 2 if i < 48 else 1) for i in range(600)])
