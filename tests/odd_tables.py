"""Small input tables of edge-case values. All names, figures and corrupt files are synthetic test data."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import workbooks
from tests.support import arrow_schema, write_table
from tests.workbooks import (
    make_landing_file,
    make_registration_row,
    build_registration_workbook,
    make_station_row,
    build_station_workbook,
)
from voltatlas.sources.tables import SCHEMAS

INT_MAX = 2**31 - 1
LONG_NAME = "past the old mill and then second left " * 4

OFFICE_STATES = ["vel", "west vel", "Vel", "a_b", "a", "", "upperdor"]
OFFICES = [
    *[
        None,
        "",
        "total",
        "rto",
        "r.t.o.",
        "arto",
        "ārta uo",
        "rto_2",
        "b_c",
        "c",
        "Tarn RTO",
        "tarn rto",
    ],
    *[
        "north tarn uo",
        "tarn, lo rto",
        "tarn-east (2)",
        "ta\xa0rn",
        "ta\trn",
        "tārn rta",
        "😀tarn",
        LONG_NAME,
    ],
]
STATION_STATES = [None, "", "vel", "west vel", "upper dor", "a", "rto"]
STATION_DISTRICTS = [
    *[
        None,
        "",
        "tarn",
        "tārn",
        "tarm",
        "trn",
        "north tarn",
        "northtarn",
        "lo",
        "c",
        "rto",
        "😀t",
        "ārta",
    ],
    *[
        LONG_NAME,
        LONG_NAME.replace(" ", "")[5:90],
        LONG_NAME.replace(" ", "")[5:60] + "x",
    ],
]
NUMBER_TEXTS = [
    *[
        None,
        "",
        " ",
        ",",
        "0",
        "-0",
        "7",
        "12",
        "1,23,456",
        " 12.7 ",
        "-12.7",
        "-0.5",
        "3.0",
        "1.2e2",
        "+5",
        ".5",
    ],
    *[
        "5.",
        "1e10",
        "1e999",
        "2147483647.9",
        "2147483648",
        "-2147483648.9",
        "NaN",
        "Infinity",
        "n/a",
        "1d",
    ],
    *["0x10", "\xa012", "\t8\n", "1 2", "1_0", "１２", "12 ", "7.4 kW", "95", "181"],
]
DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.001,
    0.125,
    0.375,
    2.675,
    4.46,
    4.459,
    10.0,
    1234.565,
]
START = datetime(2026, 3, 1, 23, 30, tzinfo=UTC)


def landing_files() -> list[dict]:
    """Return landing zone files for two states over several years, plus every kind of file that must be skipped."""
    files = [
        make_landing_file(
            f"States/{state}/sales {year}.xlsx",
            build_registration_workbook(
                make_registration_row(
                    1, " Tarn RTO ", (year - 2019) ** 2 * 3, "1,0", 1000
                ),
                make_registration_row(2, "North Lo UO", year - 2020, "n/a", "1,200"),
                make_registration_row(None, "Total", 5, 5, "many"),
                [None, None, "a note"],
                [3],
            ),
            month=year - 2020,
        )
        for state in ("Vel", "West Vel")
        for year in range(2021, 2027)
    ]
    valid_workbook = files[0]["file_bytes"]
    shifted_header = [
        "S No",
        "Office",
        "L.P.G.",
        "Electric(BOV)",
        None,
        "l.p.g.",
        "STATE",
        *workbooks.VEHICLE_CLASSES[5:],
        "T",
    ]
    station_workbook = build_station_workbook(
        make_station_row("Vel", "Tarn", "Alpha", 4),
        make_station_row(" VEL", "lo", None, "2.9", lat="12,5"),
        [None, "x"],
    )
    return [
        *files,
        make_landing_file(
            "States/Vel/Old/copy+1 %20 [25].xlsx", valid_workbook, month=5
        ),
        make_landing_file("States/undated.xlsx", valid_workbook),
        make_landing_file("States/Vel/_x_2024.xlsx", valid_workbook),
        make_landing_file("States/_Late/b_2024.xlsx", valid_workbook, month=6),
        make_landing_file("States/Vel/.x.xlsx", valid_workbook, month=5),
        make_landing_file("Charging_stations/.hidden/_third.xlsx", station_workbook),
        make_landing_file(
            "States/Dor/shifted 26.xlsx",
            build_registration_workbook(
                [1, "Dor", 2, 3, 4, 5, 6], header=shifted_header
            ),
            7,
        ),
        make_landing_file(
            "States/Dor/header only 2024.xlsx", build_registration_workbook()
        ),
        make_landing_file(
            "States/Dor/narrow 2023.xlsx",
            build_registration_workbook([1, "Dor"], header=["S No", "Office"]),
        ),
        make_landing_file(
            "States/Dor/cut off 2022.xlsx",
            valid_workbook[: len(valid_workbook) // 2],
            month=6,
        ),
        make_landing_file("States/Dor/empty.xlsx", b""),
        make_landing_file(
            "States/Dor/plain zip.xlsx",
            workbooks.zip_parts({"readme.txt": "Sheets follow."}),
        ),
        make_landing_file("States/Dor/upper case 2021.XLSX", valid_workbook),
        make_landing_file("Charging_stations/first.xlsx", station_workbook),
        make_landing_file(
            "Charging_stations/More/second.xlsx",
            build_station_workbook(make_station_row("vel", "tarn", "b", 1)),
            5,
        ),
        make_landing_file(
            "Charging_stations/no header.xlsx", workbooks.build_workbook({2: ["x"]})
        ),
        make_landing_file(
            "Charging_stations/page.xlsx", b"<html><body>Sign in</body></html>", month=5
        ),
        make_landing_file("Unsorted/sales 2024.xlsx", valid_workbook),
        make_landing_file("readme.txt", b"Ask the office."),
    ]


def landing_revisions() -> list[dict]:
    """Return landing file revisions: unchanged, corrected, reverted, corrupt, repaired, new, and with tied timestamps."""
    original_bytes = {file["file_path"]: file["file_bytes"] for file in landing_files()}
    corrected = build_registration_workbook(
        make_registration_row(1, "Tarn RTO", 9, 9, 999)
    )
    revisions = [
        ("States/Vel/sales 2021.xlsx", original_bytes["States/Vel/sales 2021.xlsx"], 8),
        ("States/Vel/sales 2022.xlsx", original_bytes["States/Vel/sales 2022.xlsx"], 9),
        ("States/Vel/sales 2022.xlsx", corrected, 8),
        *[(f"States/{state}/sales 2023.xlsx", b"", 9) for state in ("Vel", "West Vel")],
        ("States/undated.xlsx", b"", 9),
        ("States/undated.xlsx", corrected, 9),
        ("States/Dor/empty.xlsx", corrected, 8),
        ("States/_New/.2026.xlsx", corrected, 9),
        (
            "Charging_stations/first.xlsx",
            build_station_workbook(make_station_row("Vel", "Tarn", "Alpha", 5)),
            1,
        ),
        ("readme.txt", b"Ask again.", 8),
    ]
    return [
        make_landing_file(*revision) | {"revision_id": revision_id}
        for revision_id, revision in enumerate(revisions)
    ]


def write_odd_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    write_table(folder, "landing_files", landing_files())
    write_table(folder, "landing_revisions", landing_revisions())
    write_table(
        folder,
        "expected_states",
        [{"folder_name": name} for name in ("VEL", "Dor", "Old ", "States", "Nim")],
    )
    sheets = list(_generate_sheets(rng))
    write_table(folder, "registration_sheets", sheets)
    write_table(folder, "registration_rows", _generate_sheet_rows(rng, len(sheets) + 2))
    write_table(folder, "station_rows", _generate_station_rows(rng))
    write_table(
        folder,
        "stations",
        _with_skewed_duplicates(rng, [_random_station(rng) for _ in range(400)]),
    )
    write_table(
        folder,
        "scored_districts",
        _with_skewed_duplicates(
            rng, [_random_scored_district(rng) for _ in range(400)]
        ),
    )
    write_table(
        folder,
        "holdout_scores",
        _with_skewed_duplicates(rng, [_random_holdout_score(rng) for _ in range(400)]),
    )
    registrations = _with_skewed_duplicates(
        rng, [_random_registration(rng) for _ in range(900)]
    )
    schema = arrow_schema(SCHEMAS["registrations"] + ", diesel int, steam int")
    pq.write_table(
        pa.Table.from_pylist(registrations, schema), folder / "registrations.parquet"
    )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name in SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


def _with_skewed_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate a sample of the rows, and add skew by repeating one row to fill about a third of the table."""
    return [
        *rows,
        *rng.sample(rows, len(rows) // 10),
        *[rng.choice(rows)] * (len(rows) // 2),
    ]


def _random_timestamps(rng: random.Random) -> dict:
    exported_at = START + timedelta(hours=rng.choice([0, 1, 24, 500]))
    delay = rng.choice(
        [
            timedelta(0),
            timedelta(hours=24),
            timedelta(hours=24, microseconds=1),
            timedelta(40),
        ]
    )
    return {"exported_at": exported_at, "received_at": exported_at + delay}


def _generate_sheets(rng: random.Random):
    folders = [
        "States/Vel/",
        "States/Vel/",
        "States/West Vel/",
        "States/Vel /",
        "States/2024/Old/",
        "/",
        "",
    ]
    names = [
        "a_2026",
        "b 26",
        "x_2021",
        "r21_2025",
        "2020_v25",
        "12026",
        "form",
        "a_2026",
    ]
    for sheet_id in range(60):
        header = list(workbooks.REGISTRATION_HEADER)
        for _ in range(rng.choice([0, 0, 1, 4])):
            header[rng.choice([2, 3, 5, 20, 37, 38])] = rng.choice(
                [
                    None,
                    "",
                    "pure ev",
                    " PURE EV",
                    "Electric(BOV)",
                    "L.P.G.",
                    "A/B `C`",
                    "State",
                    "class 4",
                ]
            )
        yield {
            "sheet_id": sheet_id,
            "file_path": f"{rng.choice(folders)}{rng.choice(names)}.xlsx",
            "header_cells": [*header, "Remarks"][
                : rng.choice([39, 39, 39, 39, 39, 40, 38, 1, 0])
            ],
            **_random_timestamps(rng),
        }


def _generate_sheet_rows(rng: random.Random, num_sheets: int):
    for sheet_id in range(num_sheets):
        for row_no in range(5, 5 + rng.choice([0, 3, 12])):
            counts = [
                rng.choice(NUMBER_TEXTS) if rng.random() < 0.3 else "7"
                for _ in range(38)
            ]
            cells = [
                rng.choice([None, "", "1"]),
                rng.choice([None, "", " Tarn RTO ", "TĀRN RTA", "c"]),
                *counts,
            ]
            yield {
                "sheet_id": sheet_id,
                "row_no": row_no,
                "cells": cells[: rng.choice([40, 39, 39, 39, 20, 3, 1, 0])],
            }


def _generate_station_rows(rng: random.Random) -> list[dict]:
    numeric_columns = (
        "district_code",
        "charger_rating",
        "conn_rating",
        "total_connector",
    )
    rows = [
        {
            "row_id": row_id,
            "source_file": rng.choice(["a.xlsx", "b.xlsx"]),
            "operators": rng.choice([None, " ", "Zap", " zap ", "ÖKO", "zap\t"]),
            "govt_private": rng.choice([None, " Pvt "]),
            "chargers_type": rng.choice([None, " AC ", "\xa0DC"]),
            **{
                name: rng.choice([None, "  ", "\t", "Vel", " TĀRN "])
                for name in ("state", "district_v1")
            },
            **{
                name: rng.choice([None, "", "Alpha "])
                for name in ("district_v2", "city_village")
            },
            **{
                name: rng.choice(["12", "7", " 12.7 ", rng.choice(NUMBER_TEXTS)])
                for name in ("lat", "lon")
            },
            **{name: rng.choice(NUMBER_TEXTS) for name in numeric_columns},
            **_random_timestamps(rng),
        }
        for row_id in range(400)
    ]
    return _with_skewed_duplicates(rng, rows)


def _random_registration(rng: random.Random) -> dict:
    return {
        "state": rng.choice(OFFICE_STATES),
        "district": rng.choice([*OFFICES, *["tarn rto"] * 10]),
        "data_year": rng.choice(
            [None, 1999, 2021, 2022, 2023, 2024, 2025, 2025, 2026, 2026, 2027]
        ),
        "source_file": rng.choice(["a.xlsx", "b.xlsx"]),
        "pure_ev": rng.choice([None, -3, 0, 1, 20, 40, 57, 100, 201, INT_MAX]),
        "electric_bov": rng.choice([None, 0, 0, 0, 0, 0, 1, 60, INT_MAX]),
        "total_sales": rng.choice(
            [None, -INT_MAX, 0, 99, 100, 800, 1000, 1000, 20000, INT_MAX]
        ),
        "diesel": rng.choice([None, 0, 900, 980, -1]),
        "steam": rng.choice([None] * 20 + [0]),
    }


def _random_station(rng: random.Random) -> dict:
    return {
        "operators": rng.choice([None, "", "zap", "öko"]),
        "govt_private": rng.choice(
            [None, " Govt.", "GOVERNMENT", "Pvt", "private ", "\tpvt", "PSU"]
        ),
        "state": rng.choice(STATION_STATES),
        "district_v1": rng.choice(STATION_DISTRICTS),
        "district_v2": rng.choice(
            [None, None, None, "", "tarn", "lo", LONG_NAME.replace("mill", "hill", 2)]
        ),
        "district_code": 0,
        "city_village": rng.choice([None, "", "alpha", "beta"]),
        "lat": rng.choice(
            [0.0, -0.0, math.nan, 12.0, 12.0001, 12.2, 12.7, 90.0, -89.95, 90.1]
        ),
        "lon": rng.choice(
            [0.0, math.inf, 7.0, 12.0, 179.9999, -179.9999, 180.0, 181.0]
        ),
        "chargers_type": rng.choice([None, "", " AC", "ac"]),
        "charger_rating": rng.choice([-1, 0, 7, INT_MAX]),
        "conn_rating": 0,
        "total_connector": rng.choice([-5, 0, 1, 1, 2, 7, 31, INT_MAX]),
    }


def _random_scored_district(rng: random.Random) -> dict:
    state = rng.choice([None, "", "velmora", "Velmora", "östra", "no points"])
    return {
        "state": state,
        "district": rng.choice([*OFFICES, "tarvandi central rto", "o'neil 2nd (éast)"]),
        "predicted_ev_share_pct": rng.choice(DOUBLES),
        "total_sales": rng.choice([None, 0, 100, 1000, 1000]),
        "total_operational_charging_points": rng.choice(
            [None, 0, 7, -1234, 12480, 2**53 + 1]
        ),
        "charger_to_market_ratio": 0.0 if state == "no points" else rng.choice(DOUBLES),
    }


def _random_holdout_score(rng: random.Random) -> dict:
    run = rng.choice(["a", "a", "a", "b", "", "all equal", "late"])
    return {
        "model_run": run,
        "state": rng.choice([None, "vel"]),
        "district": rng.choice([None, "tarn"]),
        "data_year": 2025 if run == "late" else rng.choice([None, 2024, 2024, 2025]),
        "predicted_ev_share_pct": rng.choice(
            [rng.choice([*DOUBLES, -0.0]), rng.uniform(-1, 12)]
        ),
        "observed_ev_share_pct": (
            0.1 if run == "all equal" else rng.choice([*DOUBLES, 15.0, 20.0])
        ),
    }
