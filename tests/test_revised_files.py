"""Test reloads of revised workbooks against a pure-Python parse of the files visible to each run."""

import os
from collections import Counter

import pytest

from tests.support import assert_same_rows, dying_before_commit, read_table_rows
from tests.test_silver import assert_silver_matches_files
from tests.workbooks import (
    expected_loads,
    make_landing_file,
    make_registration_row,
    build_registration_workbook,
)
from voltatlas.plans.silver.revised import (
    REVISION_RUNS,
    landing_revised_file_reload,
    load_changed_files,
    read_revised_landing,
)


def get_latest_files(data_dir: str, revised_before) -> dict[str, dict]:
    revisions = read_table_rows(data_dir, "landing_revisions")
    revisions.sort(key=lambda row: (row["modified_at"], row["revision_id"]))
    visible_revisions = [
        row
        for row in revisions
        if not revised_before or row["modified_at"] < revised_before
    ]
    return {
        file["file_path"]: file
        for file in [*read_table_rows(data_dir, "landing_files"), *visible_revisions]
    }


def test_reprocesses_exactly_the_changed_files(spark, data_dir, tmp_path):
    current, last_run, load_counts = {}, {}, Counter()
    for run_no, revised_before in enumerate(REVISION_RUNS, start=1):
        previous, current = current, get_latest_files(data_dir, revised_before)
        changed = [
            path
            for path in current
            if current[path]["file_bytes"] != previous.get(path, {}).get("file_bytes")
        ]
        last_run |= dict.fromkeys(changed, run_no)
        load_counts.update(changed)
    expected = []
    for family, loads in expected_loads(list(current.values())).items():
        for path, rows in loads.items():
            values = [
                row[5 if family == "registrations" else -1] or 0 for row in rows or []
            ]
            status = "skipped" if rows is None else "loaded"
            expected.append(
                (
                    path,
                    family,
                    last_run[path],
                    load_counts[path],
                    status,
                    len(values),
                    sum(values),
                )
            )
    assert_same_rows(
        landing_revised_file_reload(spark, data_dir, str(tmp_path)), expected
    )
    assert_silver_matches_files(spark, str(tmp_path), list(current.values()))


def test_failed_reload_leaves_silver_unchanged_and_can_be_retried(
    spark, odd_dir, tmp_path
):
    silver_dir = str(tmp_path)
    first_cutoff = REVISION_RUNS[0]
    load_changed_files(read_revised_landing(spark, odd_dir, first_cutoff), silver_dir)
    with dying_before_commit("_seals"), pytest.raises(OSError):
        load_changed_files(read_revised_landing(spark, odd_dir), silver_dir)
    assert_silver_matches_files(
        spark, silver_dir, list(get_latest_files(odd_dir, first_cutoff).values())
    )
    assert load_changed_files(read_revised_landing(spark, odd_dir), silver_dir) == 2
    assert_silver_matches_files(
        spark, silver_dir, list(get_latest_files(odd_dir, None).values())
    )


def test_detects_content_change_with_same_mtime_in_landing_directory(spark, tmp_path):
    def write_landing_file(name, total):
        file = make_landing_file(
            f"States/Vel/{name}.xlsx",
            build_registration_workbook(make_registration_row(1, "tarn", 1, 1, total)),
        )
        (path := tmp_path / "landing" / file["file_path"]).parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_bytes(file["file_bytes"])
        os.utime(path, (0, 10**9))
        return file

    unchanged_file = write_landing_file("2024", 100)
    _ = write_landing_file("_2025", 200)
    load_changed_files(
        read_revised_landing(spark, f"{tmp_path}/landing"), f"{tmp_path}/silver"
    )
    revised_file = write_landing_file("_2025", 300)
    load_changed_files(
        read_revised_landing(spark, f"{tmp_path}/landing"), f"{tmp_path}/silver"
    )
    assert_silver_matches_files(
        spark, f"{tmp_path}/silver", [unchanged_file, revised_file]
    )
    assert len(list(tmp_path.glob("silver/registrations/*/data_year=2024"))) == 1
