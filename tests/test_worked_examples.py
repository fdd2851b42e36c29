"""Test jobs on small synthetic datasets against hand-calculated expected results."""

import math
from datetime import UTC, datetime

import pytest

from tests.support import assert_same_rows, write_table
from tests.workbooks import REGISTRATION_HEADER, make_landing_file
from voltatlas import jobs

KM_PER_DEGREE = 6371 * math.pi / 180
MAY, JUNE, JULY, AUGUST = (
    datetime(2026, month, 1, tzinfo=UTC) for month in (5, 6, 7, 8)
)


def records(columns: str, *rows: tuple, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in rows]


def make_sheet_row(
    pure_ev: str | None, total: str | None, *extra_cells: str | None
) -> list:
    return [
        "1",
        "Tarn",
        pure_ev,
        "0",
        *extra_cells,
        *["0"] * (34 - len(extra_cells)),
        total,
    ]


TABLES = {
    "registrations": records(
        "state district data_year pure_ev electric_bov total_sales",
        ("vel", "tarn rto", 2022, 3, 1, 100),
        ("vel", "tarn rto", 2024, 10, 6, 200),
        ("vel", "tarn rto", 2025, 30, 0, 250),
        ("vel", "tarn rto", 2026, 15, 5, 100),
        ("vel", "north tarn uo", 2026, 1, 0, 300),
        ("vel", "tarn", None, 5, 5, 10),
        ("west dor", "lo", 2025, None, 2, 0),
        ("west dor", "lo", 2026, 4, 1, 50),
        source_file="a.xlsx",
    ),
    "stations": records(
        "operators govt_private state district_v1 city_village lat lon chargers_type charger_rating total_connector",
        ("zap", "Pvt", "vel", "tarn", "alpha", 12.5, 77.5, "AC", 7, 1),
        ("grid", "Govt.", "vel", "tarn", "alpha", 12.5, 77.5, " ac", 22, 1),
        ("zap", "private", "vel", "tarn", "beta", 12.6, 77.5, "ac", 0, 4),
        ("grid", None, "vel", "northtarn", None, 0.0, 0.0, None, 50, 4),
        ("zap", "Pvt", "westdor", "lo", "gamma", 30.5, 70.5, "dc", 60, 0),
    ),
    "scored_districts": records(
        "state district predicted_ev_share_pct total_sales total_operational_charging_points charger_to_market_ratio",
        ("vel", "tarn-east rto", 4.46, 1000, 1250, 1.25),
        ("vel", "lo", 7.125, 10, 0, 0.0),
        ("vel", "mar", 1.0, 100, 25, 0.25),
        ("dor", "nim", None, 5, None, None),
    ),
    "holdout_scores": records(
        "state data_year predicted_ev_share_pct observed_ev_share_pct",
        ("vel", 2024, 2.0, 4.0),
        ("vel", 2024, 3.0, 10.0),
        ("vel", 2024, 5.0, 6.0),
        ("dor", 2024, 9.0, 12.0),
        ("dor", 2025, 3.0, 3.0),
        ("dor", 2025, None, 20.0),
        model_run="a",
        district="lo",
    ),
    "registration_sheets": records(
        "sheet_id file_path exported_at header_cells",
        (1, "States/Vel/2020_v25.xlsx", MAY, REGISTRATION_HEADER),
        (2, "States/Vel/2020_v25.xlsx", JULY, REGISTRATION_HEADER),
        (3, "States/Vel/x 2025.xlsx", JUNE, REGISTRATION_HEADER),
        (4, "form.xlsx", JUNE, ["S No", "Office", "", "pure ev", "Pure EV"]),
        received_at=AUGUST,
    ),
    "registration_rows": records(
        "sheet_id cells",
        (1, make_sheet_row("1,000", "2000")),
        (2, make_sheet_row("12.7", "1e10", "n/a", "-2", None)),
        (3, make_sheet_row("1000.0", " 2000 ")),
        (4, make_sheet_row("n/a", "n/a")),
        row_no=5,
    ),
    "station_rows": records(
        "row_id operators govt_private state lat lon chargers_type charger_rating total_connector",
        *[(1, " ZAP ", " Pvt", "VĒL", " 12.5 ", "77,5", " AC ", "7.4", "two")] * 2,
        source_file="a.xlsx",
    ),
    "expected_states": records("folder_name", ("Vel",), ("Dor",)),
    "landing_files": [
        *[
            make_landing_file(f"States/VEL/{year}.xlsx", str(year).encode(), month=2)
            for year in (21, 2022, 2023, 2026)
        ],
        make_landing_file("States/Vel/2024.XLSX", b"21"),
        make_landing_file("Charging_stations/earlier.xlsx", b"21", month=1),
    ],
}

# The yearly EV shares of office 'tarn rto' are 4, 8, 12 and 20 percent.
TARN_2026 = (
    2026,
    "vel",
    "tarn rto",
    100,
    20,
    -60.0,
    -33.33,
    20.0,
    8.0,
    8.0,
    "vel_tarn rto",
)
NORTH_2026 = (
    2026,
    "vel",
    "north tarn uo",
    300,
    1,
    0.0,
    0.0,
    0.33,
    8.0,
    8.0,
    "vel_north tarn uo",
)
HIGH = "HIGH ADOPTION ZONE"
NORMAL = "NORMAL GROWTH ZONE"

EXPECTED = {
    jobs.gold_market_training: [
        (2022, "vel", "tarn rto", 100, 4, 0.0, 0.0, 4.0, 8.0, 8.0, "vel_tarn rto"),
        (2024, "vel", "tarn rto", 200, 16, 100.0, 300.0, 8.0, 4.0, 8.0, "vel_tarn rto"),
        (2025, "vel", "tarn rto", 250, 30, 25.0, 87.5, 12.0, 6.0, 8.0, "vel_tarn rto"),
        (2025, "west dor", "lo", 0, None, 0.0, 0.0, 0.0, 0.0, 0.0, "west dor_lo"),
    ],
    jobs.gold_market_inference: [
        (*TARN_2026, 3, 6, 0.06),
        (*NORTH_2026, 3, 6, 0.02),
        (*NORTH_2026, 1, 4, 4 / 300),
        (
            2026,
            "west dor",
            "lo",
            50,
            5,
            0.0,
            0.0,
            10.0,
            0.0,
            0.0,
            "west dor_lo",
            0,
            0,
            0.0,
        ),
    ],
    jobs.gold_city_allocation: [
        ("vel", "tarn", "alpha", 2, 33.33),
        ("vel", "tarn", "beta", 4, 66.67),
        ("vel", "northtarn", None, 4, 100.0),
        ("westdor", "lo", "gamma", 0, 0.0),
    ],
    jobs.silver_station_city_totals: [
        ("vel", "tarn", "alpha", 2, 2),
        ("vel", "tarn", "beta", 1, 4),
        ("vel", "northtarn", None, 1, 4),
        ("westdor", "lo", "gamma", 1, 0),
    ],
    jobs.silver_tables_publish: [
        ("silver_registrations", 8, 8, 1010),
        ("silver_stations", 5, 13, 10),
        ("silver_station_totals", 4, 5, 10),
    ],
    jobs.missing_state_years: [
        ("Vel", 2024, False),
        ("Vel", 2025, False),
        *[("Dor", year, True) for year in range(2021, 2027)],
    ],
    jobs.landing_duplicate_files: [
        (
            "States/VEL/21.xlsx",
            datetime(2026, 2, 1, tzinfo=UTC),
            2,
            "Charging_stations/earlier.xlsx",
        )
    ],
    jobs.sheet_path_tags: [
        (1, "vel", "2020_v25.xlsx", "2025", 2025, 2020, True),
        (2, "vel", "2020_v25.xlsx", "2025", 2025, 2020, True),
        (3, "vel", "x 2025.xlsx", "2025", 2025, 2025, False),
        (4, None, "form.xlsx", "Unknown", None, None, False),
    ],
    jobs.sheet_header_audit: [
        *[(sheet_id, 39, True, 3, 4, 0, 0, True) for sheet_id in (1, 2, 3)],
        (4, 5, False, 4, None, 1, 1, False),
    ],
    jobs.registration_cell_rejects: [
        (2, 5, 3, "PURE EV", "12.7", "fraction", 12),
        (2, 5, 5, "CLASS 3", "n/a", "unreadable", 0),
        (2, 5, 6, "CLASS 4", "-2", "negative", -2),
        (2, 5, 7, "CLASS 5", None, "missing", 0),
        (2, 5, 39, "TOTAL", "1e10", "overflow", None),
    ],
    jobs.registration_revision_history: [
        ("vel", "tarn", 2025, 1, 1000, 0, 2000, MAY, JULY),
        ("vel", "tarn", 2025, 2, 12, 0, None, JULY, None),
    ],
    jobs.station_rows_clean: [
        (1, "zap", " Pvt", "vēl", None, None, 0, None, 12.5, 0.0, "AC", 7, 0, 0)
    ],
    jobs.registration_total_check: [
        ("vel", "tarn rto", 2022, "a.xlsx", 100, 4, 96, "sum_differs"),
        ("vel", "tarn rto", 2024, "a.xlsx", 200, 16, 184, "sum_differs"),
        ("vel", "tarn rto", 2025, "a.xlsx", 250, 30, 220, "sum_differs"),
        ("vel", "tarn rto", 2026, "a.xlsx", 100, 20, 80, "sum_differs"),
        ("vel", "north tarn uo", 2026, "a.xlsx", 300, 1, 299, "sum_differs"),
        ("west dor", "lo", 2025, "a.xlsx", 0, 2, -2, "ev_above_total"),
        ("west dor", "lo", 2026, "a.xlsx", 50, 5, 45, "sum_differs"),
    ],
    jobs.registration_panel_audit: [
        ("vel", "tarn rto", 2022, 2026, 4, 1, 0, 0, 0),
        ("vel", "north tarn uo", 2026, 2026, 1, 0, 0, 0, 0),
        ("vel", "tarn", None, None, 0, 0, 0, 0, 1),
        ("west dor", "lo", 2025, 2026, 2, 0, 0, 0, 0),
    ],
    jobs.high_adoption_streaks: [
        ("vel", "tarn rto", 4, 2022, 2026, 3),
        ("west dor", "lo", 1, 2026, 2026, 1),
    ],
    jobs.calendar_yoy_growth: [
        ("vel", "tarn rto", 2022, 100, 4, None, None, 0.0, 0.0),
        ("vel", "tarn rto", 2024, 200, 16, None, None, 0.0, 0.0),
        ("vel", "tarn rto", 2025, 250, 30, 200, 16, 25.0, 87.5),
        ("vel", "tarn rto", 2026, 100, 20, 250, 30, -60.0, -100 / 3),
        ("vel", "north tarn uo", 2026, 300, 1, None, None, 0.0, 0.0),
        ("west dor", "lo", 2025, 0, None, None, None, 0.0, 0.0),
        ("west dor", "lo", 2026, 50, 5, 0, None, 0.0, 0.0),
    ],
    jobs.leak_free_encoding: [
        ("vel", "tarn rto", 2022, None, None, None),
        ("vel", "tarn rto", 2024, 4.0, 4.0, 4.0),
        ("vel", "tarn rto", 2025, 6.0, 6.0, 6.0),
        ("vel", "tarn rto", 2026, 8.0, 8.0, 8.0),
        ("vel", "north tarn uo", 2026, None, 8.0, 8.0),
        ("west dor", "lo", 2025, None, None, None),
        ("west dor", "lo", 2026, 0.0, 0.0, 0.0),
    ],
    jobs.district_name_keys: [
        ("vel", "tarn rto", "tarn", "vel_tarn rto", 2),
        ("vel", "tarn", "tarn", "vel_tarn", 2),
        ("vel", "north tarn uo", "northtarn", "vel_north tarn uo", 1),
        ("west dor", "lo", "lo", "west dor_lo", 1),
    ],
    jobs.state_year_ev_totals: [
        *[
            (grain, state, 2022, 1, 100, 4, 4.0, 4.0)
            for grain, state in (("state_year", "vel"), ("year", None))
        ],
        *[
            (grain, state, 2024, 1, 200, 16, 8.0, 8.0)
            for grain, state in (("state_year", "vel"), ("year", None))
        ],
        *[
            (grain, state, 2025, 1, 250, 30, 12.0, 12.0)
            for grain, state in (("state_year", "vel"), ("year", None))
        ],
        ("state_year", "vel", 2026, 2, 400, 21, 5.25, 61 / 6),
        ("state_year", "west dor", 2026, 1, 50, 5, 10.0, 10.0),
        ("year", None, 2026, 3, 450, 26, 52 / 9, 91 / 9),
        ("state", "vel", None, 5, 950, 71, 142 / 19, 133 / 15),
        ("state", "west dor", None, 1, 50, 5, 10.0, 10.0),
        ("all", None, None, 6, 1000, 76, 7.6, 163 / 18),
    ],
    jobs.station_district_totals: [
        ("vel", "tarn", 2, 3, 6),
        ("vel", "northtarn", 1, 1, 4),
        ("westdor", "lo", 1, 1, 0),
    ],
    jobs.station_match_audit: [
        ("vel", "tarn", 6, 2, "shared"),
        ("vel", "northtarn", 4, 1, "single"),
        ("westdor", "lo", 0, 0, "unmatched"),
    ],
    jobs.station_state_match_audit: [("westdor", 1, 0, "west dor")],
    jobs.district_best_match: [
        ("vel", "tarn rto", "vel", "tarn", 3, 6),
        ("vel", "north tarn uo", "vel", "northtarn", 1, 4),
        ("west dor", "lo", "westdor", "lo", 1, 0),
    ],
    jobs.city_demand_allocation: [
        ("vel", "tarn", "alpha", 2, 20, 20 / 3),
        ("vel", "tarn", "beta", 4, 20, 40 / 3),
        ("vel", "northtarn", None, 4, 1, 1.0),
        ("westdor", "lo", "gamma", 0, 5, 0.0),
    ],
    jobs.operator_state_shares: [
        ("vel", "zap", 2, 1, 5, 50.0, 1),
        ("vel", "grid", 2, 2, 5, 50.0, 1),
        ("westdor", "zap", 1, 1, 0, 0.0, 1),
    ],
    jobs.charger_capacity_mix: [
        ("vel", "private", "ac", 2, 5, 7, 1),
        ("vel", "government", "ac", 1, 1, 22, 0),
        ("vel", "unknown", None, 1, 4, 50, 0),
        ("westdor", "private", "dc", 1, 0, 60, 0),
    ],
    jobs.station_sites: [
        (12.5, 77.5, "vel", "tarn", 2, 2, 2, 22),
        (12.6, 77.5, "vel", "tarn", 1, 1, 4, 0),
        (30.5, 70.5, "westdor", "lo", 1, 1, 0, 60),
    ],
    jobs.nearest_site_distance: [
        (12.5, 77.5, KM_PER_DEGREE / 10, False),
        (12.6, 77.5, KM_PER_DEGREE / 10, False),
        (30.5, 70.5, None, True),
    ],
    jobs.system_baseline: [(425.0, 3)],
    jobs.dashboard_card_texts: [
        ("vel", "tarn-east rto", "VEL", "Tarn-East Rto", "4.46%", "1,250", "1,275"),
        ("vel", "lo", "VEL", "Lo", "7.12%", "0", "1,275"),
        ("vel", "mar", "VEL", "Mar", "1.00%", "25", "1,275"),
        ("dor", "nim", "DOR", "Nim", None, None, None),
    ],
    jobs.dashboard_charger_advice: [
        ("vel", "tarn-east rto", HIGH, "Sufficient", "sufficient, high adoption"),
        ("vel", "lo", HIGH, "Below State Average", "needs more, high adoption"),
        ("vel", "mar", NORMAL, "Below State Average", "needs more, not high yet"),
        ("dor", "nim", NORMAL, "N/A", "N/A"),
    ],
    jobs.charger_gap_ranking: [("vel", "lo", 7.125, 0.0, 0.5, 5, 1, 1)],
    jobs.cutoff_curve: [
        ("a", 2.0, 2, 3, 0, 0.4, 1.0, 4 / 7),
        ("a", 3.0, 2, 2, 0, 0.5, 1.0, 2 / 3),
        ("a", 5.0, 1, 1, 1, 0.5, 0.5, 0.5),
        ("a", 9.0, 1, 0, 1, 1.0, 0.5, 2 / 3),
    ],
    jobs.f1_cutoff_calibration: [("a", 3.0, 2, 2, 0, 2 / 3)],
    jobs.calibrated_adoption_flags: [
        ("a", "dor", "lo", 3.0, 3.0, 1),
        ("a", "dor", "lo", None, 3.0, 0),
    ],
    jobs.cutoff_confusion_by_state: [
        ("a", "vel", 0, 1, 1, 1, 0.0, 0.0, 0.0),
        ("a", "dor", 1, 0, 0, 1, 1.0, 1.0, 1.0),
    ],
    jobs.model_run_errors: [("a", 5, 2.6, math.sqrt(12.6), -2.6, -0.05)],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, worked_dir, job):
    assert_same_rows(job(spark, worked_dir), EXPECTED[job])


def test_district_page_includes_statewide_metrics(spark, worked_dir):
    texts = ("VEL", "Lo", HIGH, "7.12%", "0", "1,275")
    advice = ("Below State Average", "Needs More Chargers and shows high adoption")
    page_df = jobs.dashboard_district_page(spark, worked_dir, "Vel", "LO")
    assert_same_rows(page_df, [("vel", "lo", *texts, 0.0, 0.5, *advice)])
    card_texts_df = jobs.dashboard_card_texts(spark, worked_dir, "Vel", "LO")
    assert_same_rows(card_texts_df, EXPECTED[jobs.dashboard_card_texts][1:2])
    assert jobs.dashboard_district_page(spark, worked_dir, "vel", "null").isEmpty()


def test_feature_drift_computes_total_sales_psi_for_state(spark, worked_dir):
    # The historical totals 0, 100, 200 and 250 give the bin edges 0, 0, 100, 100, 100, 200, 200, 250, 250. The
    # state's historical rows fall in bins 2, 5 and 7, and its snapshot rows in bins 2 and 9.
    bin_counts = [(1, 1), (1, 0), (1, 0), (0, 1), *[(0, 0)] * 7]
    shares = [
        ((history + 0.5) / 8.5, (snapshot + 0.5) / 7.5)
        for history, snapshot in bin_counts
    ]
    psi = sum((q - p) * math.log(q / p) for p, q in shares)
    drift_df = jobs.snapshot_feature_drift(spark, worked_dir)
    assert_same_rows(
        drift_df.filter("feature = 'total_sales' AND state = 'vel'"),
        [("total_sales", "vel", 3, 2, psi)],
    )


def test_position_outliers_flag_swapped_coordinates(spark, tmp_path):
    positions = [(12.1, 77.1), (12.2, 77.2), (15.5, 77.5), (77.5, 12.5)]
    data_dir = write_table(
        tmp_path,
        "stations",
        records("lat lon", *positions, state="vel", district_v1="tarn"),
    )
    outliers = {
        row.lat: row
        for row in jobs.station_position_outliers(spark, data_dir).collect()
    }
    assert {lat: row.swapped for lat, row in outliers.items()} == {
        15.5: False,
        77.5: True,
    }
    assert outliers[15.5].distance_km == pytest.approx(3 * KM_PER_DEGREE)
