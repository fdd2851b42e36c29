"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.support import session_settings
from voltatlas.operators.sizing import SMALL_INPUT_SETTING, is_small, with_join_hint
from voltatlas.plans.charging.matching import district_best_match, station_match_audit
from voltatlas.plans.charging.sites import nearest_site_distance
from voltatlas.plans.charging.spellings import district_fuzzy_match
from voltatlas.plans.dashboard.cards import dashboard_card_texts
from voltatlas.plans.dashboard.selection import district_lookup
from voltatlas.plans.deliveries.registrations import registration_rows_clean
from voltatlas.sources.tables import read_table
from voltatlas.storage.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.mark.parametrize(
    "job",
    [
        station_match_audit,
        district_best_match,
        district_fuzzy_match,
        nearest_site_distance,
        registration_rows_clean,
        dashboard_card_texts,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, tiny_dir, plan_of, job):
    assert not re.search(
        "NestedLoop|Cartesian|EvalPython", plan_of(job(spark, tiny_dir))
    )


def test_filter_is_pushed_down_to_file_scan(spark, tiny_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(state,vel\)",
        plan_of(district_lookup(spark, tiny_dir, "VEL", "x")),
    )


def test_only_inputs_within_size_threshold_are_broadcast(spark, tiny_dir, plan_of):
    stations_df = read_table(spark, tiny_dir, "stations")
    registrations_df = read_table(spark, tiny_dir, "registrations")
    assert is_small(stations_df) and "Broadcast" in plan_of(
        registrations_df.join(with_join_hint(stations_df), "state")
    )
    with session_settings(spark, {SMALL_INPUT_SETTING: "1000"}):
        assert "Broadcast" not in plan_of(
            registrations_df.join(with_join_hint(stations_df), "state")
        )
