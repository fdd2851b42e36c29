"""Exact, model-agnostic Shapley values for the EV-share model's features.

The baseline is an office that matches the national profile: all its features are 0. A feature's
contribution is the marginal effect of changing it from 0 to the office's value, averaged over all feature
orderings. There are few features, so every subset is scored.
"""

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltatlas.models.features import FEATURES
from voltatlas.models.regressors import PREDICTION, with_predictions
from voltatlas.models.share import ShareModel


def explain(model: ShareModel, offices: DataFrame) -> DataFrame:
    """Return Shapley values as one row per office and feature. ``offices`` must be distinct.

    Adds ``feature``, ``feature_value``, ``contribution``, ``base_pct`` and the prediction, which equals the
    baseline plus the sum of the office's contributions.
    """
    num_subsets = 2 ** len(FEATURES)
    coalitions = model.profiles.describe(offices).withColumns(
        {
            "own_values": F.array(*FEATURES),
            "subset": F.explode(F.lit(list(range(num_subsets)))),
        }
    )
    mask_exprs = {
        name: f"if(getbit(subset, {bit}) = 1, {name}, 0)"
        for bit, name in enumerate(FEATURES)
    }
    # A model without a regressor predicts the state mean, so state_lead only affects it through that column.
    national_mean = f"{model.profiles.nation['national_mean_pct']}D"
    mask_exprs["state_mean_pct"] = (
        f"if(getbit(subset, {FEATURES.index('state_lead')}) = 1, state_mean_pct, {national_mean})"
    )
    coalitions = coalitions.withColumns(
        {name: F.expr(expr) for name, expr in mask_exprs.items()}
    )
    subset_predictions = F.sort_array(F.collect_list(F.struct("subset", PREDICTION)))[
        PREDICTION
    ].alias("shares")
    scored = (
        with_predictions(coalitions, model.regressor)
        .groupBy(*offices.columns, "own_values")
        .agg(subset_predictions)
    )

    def build_contribution_sql(bit: int) -> str:
        return " + ".join(
            f"(shares[{subset | 1 << bit}] - shares[{subset}])"
            f" / {len(FEATURES) * comb(len(FEATURES) - 1, subset.bit_count())}"
            for subset in range(num_subsets)
            if not subset >> bit & 1
        )

    stack_args = ", ".join(
        f"'{name}', string(own_values[{bit}]), {build_contribution_sql(bit)}"
        for bit, name in enumerate(FEATURES)
    )
    return scored.selectExpr(
        *offices.columns,
        f"stack({len(FEATURES)}, {stack_args}) AS (feature, feature_value, contribution)",
        "shares[0] AS base_pct",
        f"shares[{num_subsets - 1}] AS {PREDICTION}",
    )
