"""Charging point supply by location, operator, ownership and charger type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.functions.names import plain_name
from voltatlas.functions.numbers import share_pct
from voltatlas.operators.keyed import join_lookup, with_group_aggregates
from voltatlas.operators.ordered import PrecedingSum, apply_window_functions
from voltatlas.operators.sizing import materialize_if_large
from voltatlas.plans.gold.market import district_totals
from voltatlas.plans.silver.loads import compute_city_totals
from voltatlas.sources.tables import read_table


def station_district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up city-level station and charging point totals to districts."""
    return district_totals(compute_city_totals(read_table(spark, data_dir, "stations")))


def operator_state_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the charging operators of each state by their share of its charging points."""
    operators = materialize_if_large(
        read_table(spark, data_dir, "stations")
        .groupBy("state", "operators")
        .agg(
            F.count("*").alias("n_chargers"),
            F.count_distinct("district_v1").alias("n_districts"),
            F.sum("total_connector").alias("charging_points"),
        )
    )
    with_totals = with_group_aggregates(
        operators, ["state"], F.sum("charging_points").alias("state_points")
    )
    # Tied operators share a rank, so rank the distinct charging point totals instead of the operators.
    operator_counts = operators.groupBy("state", "charging_points").count()
    ranked = apply_window_functions(
        operator_counts,
        ["state"],
        [F.desc("charging_points")],
        larger=PrecedingSum("count"),
    )
    return join_lookup(
        with_totals, materialize_if_large(ranked), ["state", "charging_points"]
    ).select(
        *operators.columns,
        share_pct(F.col("charging_points"), F.col("state_points")).alias("share_pct"),
        (F.zeroifnull("larger") + 1).cast("int").alias("rank_no"),
    )


def charger_capacity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chargers, charging points and installed power by state, ownership and charger type."""
    metrics = {
        "n_chargers": F.count("*"),
        "charging_points": F.sum("total_connector"),
        "installed_kw": F.expr("sum(greatest(charger_rating, 0))"),
        "unrated_chargers": F.expr("count_if(charger_rating <= 0)"),
    }
    # The raw values have low cardinality, so pre-aggregate on them and normalise only the groups.
    raw_totals = (
        read_table(spark, data_dir, "stations")
        .groupBy("state", "govt_private", "chargers_type")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    owner = plain_name("govt_private")
    ownership = (
        F.when(owner.startswith("gov"), "government")
        .when(owner.startswith("private") | owner.startswith("pvt"), "private")
        .otherwise("unknown")
    )
    groups = raw_totals.groupBy(
        "state",
        ownership.alias("ownership"),
        plain_name("chargers_type").alias("charger_type"),
    )
    return groups.agg(*[F.sum(name).alias(name) for name in metrics])
