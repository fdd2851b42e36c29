"""Office-level models: high-adoption classification, segmentation and adoption curve fitting."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.domain import FIRST_YEAR, OFFICE_KEY, REPORTING_YEARS, SNAPSHOT_YEAR
from voltatlas.functions.adoption import (
    has_plausible_counts,
    threshold_flag,
    yearly_threshold_pct,
)
from voltatlas.models.curves import fit_logistic_curve
from voltatlas.models.features import FEATURES, feature_table, log_odds_of, with_vector
from voltatlas.models.regressors import with_neutral_examples
from voltatlas.operators.keyed import join_lookup
from voltatlas.plans.market.panel import (
    compare_latest_two_years,
    read_shares,
    pivot_years,
)
from voltatlas.storage.scratch import materialize

log = logging.getLogger(__name__)

_CLASSIFIER_FEATURES = (*FEATURES, "national_margin")
_SEGMENT_FEATURES = ("ev_share_pct", "gain_points", "log_total")


def high_adoption_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on historical high-adoption flags and predict a probability for each current-year row.

    ``is_high_adoption_zone`` is computed from year-to-date counts for comparison; it is not a model input.
    """
    shares = read_shares(spark, data_dir).filter(
        F.col("data_year").between(FIRST_YEAR, SNAPSHOT_YEAR)
    )
    # The threshold rises over time, so add the gap between the national level and each year's threshold as a feature.
    margin = F.col("national_level") - log_odds_of(yearly_threshold_pct())
    features = feature_table(shares, SNAPSHOT_YEAR).withColumn(
        "national_margin", margin
    )

    # Weights sum to 1 per office and year, so offices with duplicate rows aren't overweighted.
    labels = "stack(2, 1D, high_adoption_rows / rows, 0D, 1 - high_adoption_rows / rows) AS (label, weight)"
    examples = features.filter("rows > 0 AND earlier_rows > 0").selectExpr(
        *_CLASSIFIER_FEATURES, labels
    )
    examples = with_neutral_examples(examples.filter("weight > 0"), labels=[0.0, 1.0])
    classifier = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=25, tol=1e-4
    ).fit(with_vector(examples, _CLASSIFIER_FEATURES))
    _warn_if_unconverged(
        "classifier", classifier.summary.totalIterations, classifier.getMaxIter()
    )

    is_current = F.col("data_year") == SNAPSHOT_YEAR
    probabilities = classifier.transform(
        with_vector(features.filter(is_current), _CLASSIFIER_FEATURES)
    ).select(*OFFICE_KEY, vector_to_array(F.col("probability"))[1].alias("probability"))
    flag = F.when(
        has_plausible_counts(),
        threshold_flag(F.col("ev_share_pct"), yearly_threshold_pct()),
    )
    current = shares.filter(is_current).select(
        *OFFICE_KEY, "total_sales", flag.alias("is_high_adoption_zone")
    )
    return join_lookup(current, probabilities, OFFICE_KEY)


def district_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster offices into market segments by EV share, share growth and size, numbered by ascending mean share."""
    valid_shares = read_shares(spark, data_dir).filter(has_plausible_counts())
    offices = materialize(
        compare_latest_two_years(valid_shares).selectExpr(
            *OFFICE_KEY,
            "now.ev_share_pct",
            "gain_points",
            "ln(now.total_sales) AS log_total",
        )
    )
    feature_stats = offices.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in _SEGMENT_FEATURES]
    ).first()
    if feature_stats[0][0] is None:
        return offices.withColumn("segment", F.lit(1))
    scaled = {
        f"scaled_{name}": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_SEGMENT_FEATURES, feature_stats, strict=True)
    }
    vectors = with_vector(offices.withColumns(scaled), tuple(scaled))
    kmeans_model = KMeans(k=segments, seed=1, maxIter=20, tol=0.02).fit(vectors)
    _warn_if_unconverged(
        "segmentation", kmeans_model.summary.numIter, kmeans_model.getMaxIter()
    )
    clustered = kmeans_model.transform(vectors)
    cluster_means = (
        clustered.groupBy("prediction")
        .agg(F.avg("ev_share_pct").alias("share"))
        .collect()
    )
    clusters_by_share = [
        row.prediction
        for row in sorted(cluster_means, key=lambda row: (row.share, row.prediction))
    ]
    segment = F.array_position(F.lit(clusters_by_share), F.col("prediction")).cast(
        "int"
    )
    return clustered.select(*offices.columns, segment.alias("segment"))


def adoption_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic adoption curve to each office's history and forecast its share for next year."""
    years = {f"year_{year}": year for year in REPORTING_YEARS}
    valid_shares = read_shares(spark, data_dir).filter(has_plausible_counts())
    series = (
        pivot_years(valid_shares, years)
        .select(*OFFICE_KEY, F.array(*years).alias("years"))
        .filter(
            "size(filter(years, year -> year.ev_sales > 0 AND year.ev_sales < year.total_sales)) >= 2"
        )
    )
    ev_sales, total_sales = (
        F.transform(f"years.{name}", F.zeroifnull)
        for name in ("ev_sales", "total_sales")
    )

    def predict_share(year: int) -> Column:
        share_sql = (
            f"100 / (1 + exp(-curve.intercept - curve.slope * {year - FIRST_YEAR}))"
        )
        return F.expr(share_sql).alias(f"share_{year}_pct")

    return series.withColumn("curve", fit_logistic_curve(ev_sales, total_sales)).select(
        *OFFICE_KEY,
        F.size(F.array_compact("years")).alias("n_years"),
        F.exp("curve.slope").alias("yearly_odds_factor"),
        predict_share(FIRST_YEAR),
        predict_share(SNAPSHOT_YEAR + 1),
    )


def _warn_if_unconverged(model_name: str, iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        log.warning(
            "The %s used all its %d iterations and may not have converged.",
            model_name,
            max_iterations,
        )
