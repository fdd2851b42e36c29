"""Fuzzy matching shuffles few rows per name without missing any matches. All names are synthetic."""

import random
from itertools import product

import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_df, write_table
from tests.test_operators import random_word
from tests.test_sifting import count_shuffled_rows
from tests.test_worked_examples import records
from voltatlas.operators import edit_distance
from voltatlas.plans.charging.spellings import district_fuzzy_match


def test_shuffles_few_rows_per_name_of_typical_length(
    spark, large_input_plans, tmp_path
):
    rng = random.Random(1)
    canonical_names = sorted(
        {random_word(rng, "abcdefghijklmnop", 8, 16) for _ in range(300)}
    )
    pairs = [("vel", f"{name[:3]}x{name[4:]}", name) for name in canonical_names]
    data_dir = write_table(
        tmp_path, "stations", records("state district_v1 district_v2", *pairs)
    )
    matched_df = district_fuzzy_match(spark, data_dir)
    assert 0 < count_shuffled_rows(matched_df, "_bucket") <= 50 * len(pairs)
    assert_same_rows(
        matched_df,
        [(state, misspelled, 1, name, 1) for state, misspelled, name in pairs],
    )


@pytest.mark.parametrize(
    "max_edits, most_names", [(0, 64), (1, 2), (2, 2), (2, 64), (3, 64)]
)
def test_many_similar_short_names_match_brute_force(
    spark, monkeypatch, max_edits, most_names
):
    monkeypatch.setattr(edit_distance, "_MOST_NAMES_WITH_SHORT_REST", most_names)
    rng = random.Random(2)
    dictionary = {"abb" + "".join(suffix) for suffix in product("ab", repeat=7)}
    dictionary |= {random_word(rng, "ab😀", 0, 12) for _ in range(150)}
    names = {
        prefix + random_word(rng, "aabbx😀", 0, 9)
        for prefix in ("", "ab", "abb")
        for _ in range(100)
    }
    input_dfs = (
        create_df(spark, "name string", zip(values)) for values in (names, dictionary)
    )
    expected = [
        (name, *brute_force.find_closest_name(name, dictionary, max_edits))
        for name in names
    ]
    matched_df = edit_distance.find_closest_names(*input_dfs, [], max_edits)
    assert_same_rows(matched_df, [row for row in expected if row[1] is not None])


def test_handles_null_empty_and_duplicate_names(spark, tmp_path):
    stations = records(
        "state district_v1 district_v2",
        *[("vel", "tarvendi", "tarvondi")] * 2,
        ("vel", "tarvendi", None),
        ("vel", None, "tarvandi"),
        ("vel", "tarvandi", ""),
        ("vel", "", "lo"),
        ("vel", "Lo", "lo"),
        ("dor", "tarvandi", None),
        ("dor", "x", ""),
        ("", "tarvandi", "tarvan"),
        (None, "tarvendi", "tarvandi"),
    )
    assert_same_rows(
        district_fuzzy_match(spark, write_table(tmp_path, "stations", stations)),
        [
            ("vel", "tarvendi", 3, "tarvandi", 1),
            ("vel", "Lo", 1, "lo", 1),
            ("dor", "tarvandi", 1, None, None),
            ("dor", "x", 1, None, None),
            ("", "tarvandi", 1, "tarvan", 2),
        ],
    )
