"""Tests for the forecast models: accuracy on held-out years, data leakage, and edge-case and empty input."""

import numpy as np
import pytest

from tests.support import assert_same_rows, run_sql, read_table_rows, write_table
from voltatlas.plans.forecast.evaluation import share_model_selection
from voltatlas.plans.forecast.offices import (
    adoption_curve_fit,
    district_segments,
    high_adoption_classifier,
)
from voltatlas.sql_specs import render_spec_sql

SHARES_SQL = f"({render_spec_sql('registration_shares')})"
VALID_SHARES_SQL = f"(SELECT * FROM {SHARES_SQL} WHERE total_sales > 0 AND ev_sales BETWEEN 0 AND total_sales)"
BASELINES_SQL = f"""
    SELECT state, district, data_year, ev_share_pct,
           (SELECT count(*) FROM {VALID_SHARES_SQL} e WHERE e.data_year < v.data_year) AS train_rows,
           coalesce((SELECT avg(ev_share_pct) FROM {VALID_SHARES_SQL} e WHERE e.data_year < v.data_year AND e.state = v.state),
                    (SELECT avg(ev_share_pct) FROM {VALID_SHARES_SQL} e WHERE e.data_year < v.data_year)) AS baseline_pct
    FROM {VALID_SHARES_SQL} v WHERE data_year BETWEEN 2023 AND 2025 AND train_rows > 0"""
DEDUPLICATED_SHARES_SQL = f"""
    SELECT * FROM {VALID_SHARES_SQL} WHERE district IS NOT NULL AND data_year BETWEEN 2021 AND 2026
    QUALIFY row_number() OVER (PARTITION BY state, district, data_year ORDER BY total_sales DESC, ev_sales DESC) = 1"""


def mean_absolute_error(pdf, prediction_col):
    return (pdf[prediction_col] - pdf.ev_share_pct).abs().mean()


def copy_with_modified_ev_counts(sample_dir, folder, from_year):
    """Copy the stations and registrations tables, modifying the EV counts from ``from_year`` onwards."""
    rows = read_table_rows(sample_dir, "registrations")
    for index, row in enumerate(rows):
        if (row["data_year"] or 0) >= from_year and row["pure_ev"] is not None:
            row["pure_ev"] //= 2 + index % 5
    write_table(folder, "stations", read_table_rows(sample_dir, "stations"))
    return write_table(folder, "registrations", rows)


@pytest.mark.parametrize(
    ("years", "candidates"), [([], 0), ([2025], 0), ([2024], 0), ([2024, 2025], 4)]
)
def test_model_selection_requires_training_and_validation_rows(
    spark, tmp_path, years, candidates
):
    rows = [
        {
            "state": "vel",
            "data_year": year,
            "total_sales": 9,
            "pure_ev": 1,
            "electric_bov": 0,
        }
        for year in years
    ]
    results = share_model_selection(spark, write_table(tmp_path, "registrations", rows))
    assert results.count() == candidates
    assert results.columns == [
        "candidate",
        "train_rows",
        "validation_rows",
        "mae",
        "chosen",
    ]


def test_classifier_labels_every_current_year_row(spark, data_dir):
    result = high_adoption_classifier(spark, data_dir)
    expected_sql = f"""
        SELECT state, district, total_sales,
               CASE WHEN total_sales > 0 AND ev_sales BETWEEN 0 AND total_sales THEN is_high_adoption_zone END
        FROM ({render_spec_sql("high_adoption_flags")}) WHERE data_year = 2026"""
    assert_same_rows(result.drop("probability"), run_sql(data_dir, expected_sql))
    assert result.toPandas().probability.between(0, 1).all()


def test_classifier_has_high_auc_without_current_year_leakage(
    spark, sample_dir, tmp_path
):
    result = high_adoption_classifier(spark, sample_dir)
    pdf = result.toPandas()
    positive_scores, negative_scores = (
        pdf.probability[pdf.is_high_adoption_zone == label].to_numpy()
        for label in (1, 0)
    )
    assert (
        min(len(positive_scores), len(negative_scores)) >= 100
        and (positive_scores[:, None] > negative_scores).mean() > 0.9
    )
    modified_result = high_adoption_classifier(
        spark, copy_with_modified_ev_counts(sample_dir, tmp_path, 2026)
    )
    assert_same_rows(
        modified_result.drop("is_high_adoption_zone"),
        result.drop("is_high_adoption_zone"),
        tolerance=1e-7,
    )


def test_segments_are_compact_and_numbered_by_mean_share(spark, data_dir):
    result = district_segments(spark, data_dir)
    expected_sql = f"""
        WITH years AS (SELECT * FROM ({DEDUPLICATED_SHARES_SQL}) WHERE total_sales >= 100)
        SELECT state, district, b.ev_share_pct, b.ev_share_pct - a.ev_share_pct, ln(b.total_sales)
        FROM years a JOIN years b USING (state, district) WHERE a.data_year = 2025 AND b.data_year = 2026"""
    assert_same_rows(result.drop("segment"), run_sql(data_dir, expected_sql))
    pdf = result.toPandas()
    mean_shares = pdf.groupby("segment").ev_share_pct.mean()
    assert (
        list(mean_shares.index) == [1, 2, 3, 4, 5][: len(mean_shares)]
        and mean_shares.is_monotonic_increasing
    )
    features = pdf[["ev_share_pct", "gain_points", "log_total"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(pdf.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.5 * (scaled**2).to_numpy().sum()


def test_identical_offices_form_one_segment(spark, tmp_path):
    base_row = {"state": "vel", "total_sales": 300, "pure_ev": 1, "electric_bov": 0}
    rows = [
        {"district": name, "data_year": year, **base_row}
        for name in "abcdefg"
        for year in (2025, 2026)
    ]
    segments = district_segments(spark, write_table(tmp_path, "registrations", rows))
    assert_same_rows(segments.select("segment"), [(1,)] * 7)


def test_fitted_curves_have_zero_log_likelihood_gradient(spark, data_dir):
    curves = {
        (row.state, row.district): row
        for row in adoption_curve_fit(spark, data_dir).collect()
    }
    for office_key, office_pdf in (
        run_sql(data_dir, DEDUPLICATED_SHARES_SQL)
        .to_pandas()
        .groupby(["state", "district"])
    ):
        if (
            (office_pdf.ev_sales > 0) & (office_pdf.ev_sales < office_pdf.total_sales)
        ).sum() >= 2:
            curve = curves.pop(office_key)
            period = office_pdf.data_year - 2021
            # Derive the odds from the smaller of the two shares to avoid losing precision.
            share, base_period = min(
                (curve.share_2021_pct, 0), (curve.share_2027_pct, 6)
            )
            odds = (
                share
                / (100 - share)
                * curve.yearly_odds_factor ** (period - base_period)
            )
            residual = office_pdf.ev_sales - office_pdf.total_sales * odds / (1 + odds)
            assert curve.n_years == len(office_pdf)
            assert (
                max(abs(residual.sum()), abs((residual * period).sum()))
                < 1e-7 * office_pdf.ev_sales.sum()
            )
    assert not curves


def test_fit_recovers_exact_logistic_curve(spark, tmp_path):
    base_row = {"state": "vel", "district": "tarn", "electric_bov": 0}
    counts = {2021: (1, 9), 2022: (2, 10), 2025: (16, 24)}
    rows = [
        {**base_row, "data_year": year, "pure_ev": ev, "total_sales": total}
        for year, (ev, total) in counts.items()
    ]
    curves = adoption_curve_fit(spark, write_table(tmp_path, "registrations", rows))
    assert_same_rows(curves, [("vel", "tarn", 3, 2.0, 100 / 9, 800 / 9)])
