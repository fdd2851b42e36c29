"""Unit tests for the column functions."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from voltatlas.functions import display, names, numbers, paths
from voltatlas.functions.geo import great_circle_km
from voltatlas.plans.silver.cleaning import read_count


def apply_column_function(spark, function, data_type, values):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


TEXT_CASES = {
    read_count: {
        "1,23,456": 123456,
        " 12.7 ": 12,
        "-12.7": -12,
        "1.2e2": 120,
        "\t+8\r\n": 8,
        "2147483647.9": 2147483647,
        **dict.fromkeys(
            [
                None,
                "",
                "n/a",
                "NaN",
                "Infinity",
                "1d",
                "0x10",
                "1e10",
                "\xa012",
                "1 2",
                ".",
            ]
        ),
    },
    numbers.read_decimal: {
        "7.4": 7.4,
        ".5": 0.5,
        "5.": 5.0,
        "3,3": None,
        "7.4 kW": None,
        "12 ": None,
    },
    names.plain_name: {"  TĀRN ": "tārn", "\tA\xa0": "\ta\xa0", "  ": "", None: None},
    names.match_key: {
        "North Tarn UO": "northtarn",
        "Rto., Tarn": "tarn",
        "rta rto": "",
        "arto": "arto",
        "ārta": "ārta",
        "rto_2": "rto_2",
        "r.t.o.": "rto",
        "a-b (rto)\xa0c": "a-b()\xa0c",
        None: None,
    },
    paths.file_name: {"a/b/c.xlsx": "c.xlsx", "c.xlsx": "c.xlsx", "a/": ""},
    paths.folder: {"a/b/c.xlsx": "a/b", "c.xlsx": "", "a\nb/c": "a\nb"},
    paths.folder_state: {
        "States/West Vel /c.xlsx": "west vel ",
        "/c.xlsx": "",
        "c.xlsx": None,
    },
    paths.loose_year: {
        "x_2021": 2021,
        "x_21": 2021,
        "r21_2022": 2022,
        "2020_v25": 2025,
        "26 23": 2023,
        "x": None,
    },
    paths.strict_year: {
        "2020_v25": 2020,
        "12026 2019": 2019,
        "1999": None,
        "fy 23": None,
    },
    display.title_text: {
        name: name.upper().title()
        for name in ["a-b (east) rto", "o'neil 2nd", "ésk.öm", "", "ας ΟΔΟΣ", "漢a😀b"]
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    cases = TEXT_CASES[function]
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, "string", cases),
                strict=True,
            )
        )
        == cases
    )


def test_percent_text_rounds_exact_value_half_to_even(spark):
    values = [number / 1000 for number in range(-2005, 20005, 10)] + [
        0.125,
        0.375,
        -0.001,
        1234567.891,
    ]
    values += [
        -0.0,
        0.999,
        70368744177664.09375,
        2.0**50 + 0.25,
        2.0**62 - 512,
        2.0**62,
        -(2.0**63),
        1e23,
        1.7e308,
    ]
    assert apply_column_function(spark, display.percent_text, "double", values) == [
        f"{value:.2f}%" for value in values
    ]
    assert (
        apply_column_function(
            spark, display.percent_text, "double", [None, math.nan, -math.inf]
        )
        == [None] * 3
    )


def test_count_text_preserves_bigint_precision(spark):
    values = [0, 999, -12480, 2**63 - 1]
    assert apply_column_function(spark, display.count_text, "bigint", values) == [
        f"{value:,}" for value in values
    ]


def test_growth_is_zero_without_positive_base_and_null_for_null_value(spark):
    cases = {
        (150, 100): 50.0,
        (5, 0): 0.0,
        (5, -1): 0.0,
        (5, None): 0.0,
        (None, 4): None,
        (None, 0): 0.0,
    }
    cases[-(2**31), 2**30] = -300.0
    df = create_df(spark, "now int, before int", cases)
    growth = df.select(numbers.growth_pct(F.col("now"), F.col("before")))
    assert [value for (value,) in growth.collect()] == list(cases.values())


def test_great_circle_distance_across_antimeridian(spark):
    distance = great_circle_km(*map(F.lit, (0.0, 179.5, 0.0, -179.5)))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        6371 * math.pi / 180
    )
