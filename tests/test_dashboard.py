"""Tests for dashboard query filters, cut-offs and missing-table errors."""

import pytest

from tests.support import assert_same_rows, write_table
from voltatlas.plans.dashboard.cards import dashboard_district_cards
from voltatlas.plans.dashboard.selection import (
    district_lookup,
    district_options,
    state_indicators,
    state_options,
)
from voltatlas.storage.datasets import MissingTableError


def make_scored_district(state, district, share=1.0, ratio=None, cutoff=None):
    metrics = {
        "predicted_ev_share_pct": share,
        "charger_to_market_ratio": ratio,
        "cutoff": cutoff,
    }
    return {"state": state, "district": district, **metrics}


@pytest.mark.parametrize("query", [state_options, dashboard_district_cards])
def test_missing_predictions_table_raises_descriptive_error(spark, tmp_path, query):
    with pytest.raises(MissingTableError, match="predictions table .* Run a refresh"):
        query(spark, str(tmp_path))


@pytest.mark.parametrize(
    "query", [district_options, state_indicators, dashboard_district_cards]
)
def test_state_filter_matches_filtering_full_result(spark, odd_dir, query):
    filtered_df = query(spark, odd_dir, state="ÖSTRA")
    assert not filtered_df.isEmpty()
    assert_same_rows(filtered_df, query(spark, odd_dir).filter("state = 'östra'"))


def test_quotes_in_filter_values_are_treated_as_literals(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "scored_districts",
        [make_scored_district("vel", "o'neil"), make_scored_district("vel", "tarn")],
    )
    assert_same_rows(
        district_lookup(spark, data_dir, "Vel", "O'Neil").select("district"),
        [("o'neil",)],
    )
    assert district_lookup(spark, data_dir, "vel", "x' OR '1' = '1").isEmpty()


def test_verdicts_and_zones(spark, tmp_path):
    rows = [
        make_scored_district("bare", "no points anywhere", ratio=0.0),
        make_scored_district("vel", "unknown ratio", share=4.46),
        make_scored_district("vel", "below", share=9.0, ratio=0.0, cutoff=9.5),
        make_scored_district("vel", "above", share=9.5, ratio=0.5, cutoff=9.5),
        *[make_scored_district("even", "at the mean", ratio=0.1)] * 3,
    ]
    cards = dashboard_district_cards(
        spark, write_table(tmp_path, "scored_districts", rows)
    )
    assert_same_rows(
        cards.select("district", "zone", "verdict"),
        [
            ("no points anywhere", "NORMAL GROWTH ZONE", "N/A"),
            ("unknown ratio", "HIGH ADOPTION ZONE", "N/A"),
            ("below", "NORMAL GROWTH ZONE", "Below State Average"),
            ("above", "HIGH ADOPTION ZONE", "Sufficient"),
            ("at the mean", "NORMAL GROWTH ZONE", "Sufficient"),
        ],
    )
