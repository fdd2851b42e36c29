"""Charger sufficiency verdicts and display text for the dashboard's district cards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.domain import OFFICE_KEY
from voltatlas.functions.display import count_text, percent_text, title_text
from voltatlas.operators.keyed import join_lookup
from voltatlas.operators.ordered import RowNumber, apply_window_functions
from voltatlas.operators.sizing import materialize_if_large
from voltatlas.plans.dashboard.predictions import (
    POINTS,
    PREDICTION,
    RATIO,
    deduplicate_districts,
    read_predictions,
    compute_state_metrics,
)
from voltatlas.plans.dashboard.selection import DEFAULT_DISTRICT, DEFAULT_STATE

# District card labels.
HIGH_ZONE = "HIGH ADOPTION ZONE"
NORMAL_ZONE = "NORMAL GROWTH ZONE"
NO_VERDICT = "N/A"
BELOW_AVERAGE = "Below State Average"
SUFFICIENT = "Sufficient"
# Planning advice, keyed by (verdict, zone).
ADVICE = {
    (BELOW_AVERAGE, HIGH_ZONE): "needs more, high adoption",
    (BELOW_AVERAGE, NORMAL_ZONE): "needs more, not high yet",
    (SUFFICIENT, HIGH_ZONE): "sufficient, high adoption",
    (SUFFICIENT, NORMAL_ZONE): "sufficient, not high yet",
}
# Full-sentence versions of the advice, shown on the district page.
PAGE_ADVICE = {
    (BELOW_AVERAGE, HIGH_ZONE): "Needs More Chargers and shows high adoption",
    (
        BELOW_AVERAGE,
        NORMAL_ZONE,
    ): "This district definitely needs more chargers but its not a high adoption zone yet",
    (SUFFICIENT, HIGH_ZONE): "Has sufficient chargers and also has high adoption rate",
    (
        SUFFICIENT,
        NORMAL_ZONE,
    ): "Has sufficient chargers but is not a high adoption zone yet",
}
NO_PAGE_ADVICE = "Insufficient data to evaluate charger requirement"

# The tolerance prevents floating-point error in the mean from changing the verdict.
_IS_BELOW_AVERAGE = f"state_avg_ratio - {RATIO} > 1e-12"


def dashboard_district_cards(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    district: str | None = None,
) -> DataFrame:
    """Compute the adoption zone, state metrics and charger verdict for all or selected districts."""
    zone = F.when(F.col("predicted_high_adoption") == 1, HIGH_ZONE).otherwise(
        NORMAL_ZONE
    )
    verdict = (
        F.when(
            F.expr(f"{RATIO} IS NULL OR ({RATIO} = 0 AND state_avg_ratio = 0)"),
            NO_VERDICT,
        )
        .when(F.expr(_IS_BELOW_AVERAGE), BELOW_AVERAGE)
        .otherwise(SUFFICIENT)
    )
    return _read_districts_with_state_metrics(spark, data_dir, state, district).select(
        *OFFICE_KEY,
        PREDICTION,
        POINTS,
        RATIO,
        zone.alias("zone"),
        "state_avg_ratio",
        "state_points",
        verdict.alias("verdict"),
    )


def dashboard_charger_advice(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Combine each district's charger verdict and adoption zone into the dashboard's recommendation."""
    cards = dashboard_district_cards(spark, data_dir, state)
    return cards.select(
        *OFFICE_KEY, "zone", "verdict", _build_advice_column(ADVICE, NO_VERDICT)
    )


def dashboard_card_texts(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    district: str | None = None,
) -> DataFrame:
    """Format the names, predicted share and charging point counts for all or selected prediction rows."""
    predictions = read_predictions(spark, data_dir, state=state, district=district)
    state_metrics = materialize_if_large(
        compute_state_metrics(read_predictions(spark, data_dir, state=state))
    )
    text_columns = _build_text_columns()
    return (
        join_lookup(predictions, state_metrics, ["state"])
        .withColumns(text_columns)
        .select(*OFFICE_KEY, *text_columns)
    )


def dashboard_district_page(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    district: str = DEFAULT_DISTRICT,
) -> DataFrame:
    """Return the selected district's page data: zone, formatted metrics, charger verdict and advice."""
    card = dashboard_district_cards(spark, data_dir, state, district).withColumns(
        _build_text_columns()
    )
    return card.select(
        *OFFICE_KEY,
        "state_text",
        "district_text",
        "zone",
        "share_text",
        "points_text",
        "state_points_text",
        RATIO,
        "state_avg_ratio",
        "verdict",
        _build_advice_column(PAGE_ADVICE, NO_PAGE_ADVICE),
    )


def charger_gap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank high-adoption districts by the additional charging points needed to reach their state's mean ratio."""
    gaps = (
        _read_districts_with_state_metrics(spark, data_dir)
        .filter(
            f"predicted_high_adoption = 1 AND total_sales > 0 AND {_IS_BELOW_AVERAGE}"
        )
        .selectExpr(
            *OFFICE_KEY,
            PREDICTION,
            RATIO,
            "state_avg_ratio",
            f"ceil(round((state_avg_ratio - {RATIO}) * total_sales, 6)) AS points_needed",
        )
    )
    ranks = {"national_rank": RowNumber(), "state_rank": RowNumber(among=("state",))}
    return apply_window_functions(
        materialize_if_large(gaps), [], [F.desc("points_needed"), *OFFICE_KEY], **ranks
    )


def _read_districts_with_state_metrics(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    district: str | None = None,
) -> DataFrame:
    """Read the selected districts with state metrics, which are computed over all districts in the state."""
    districts = deduplicate_districts(
        read_predictions(spark, data_dir, state=state, district=district)
    )
    return join_lookup(
        districts,
        materialize_if_large(
            compute_state_metrics(read_predictions(spark, data_dir, state=state))
        ),
        ["state"],
    )


def _build_text_columns() -> dict[str, Column]:
    return {
        "state_text": F.upper("state"),
        "district_text": title_text("district"),
        "share_text": percent_text(F.col(PREDICTION)),
        "points_text": count_text(POINTS),
        "state_points_text": count_text("state_points"),
    }


def _build_advice_column(
    messages: dict[tuple[str, str], str], default_message: str
) -> Column:
    cases = [
        F.when((F.col("verdict") == verdict) & (F.col("zone") == zone), message)
        for (verdict, zone), message in messages.items()
    ]
    return F.coalesce(*cases, F.lit(default_message)).alias("advice")
