"""Registration aggregates by state and year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltatlas.functions.numbers import share_pct
from voltatlas.plans.market.panel import read_shares
from voltatlas.plans.silver.classes import class_totals
from voltatlas.sources.tables import read_table_with_merged_schema

_STATE_YEAR = ("state", "data_year")
# Indexed by the grouping_id() of a cube over state and year.
_GRAINS = ("state_year", "state", "year", "all")


def state_year_ev_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll registrations up to state and national totals, by year and overall, with their EV shares."""
    valid_df = (
        read_shares(spark, data_dir)
        .filter("total_sales > 0")
        .dropna(subset=["data_year", "ev_sales"])
    )
    # Pre-aggregate to the finest grain, because a cube replicates its input once per grouping set.
    state_year_df = valid_df.groupBy(*_STATE_YEAR).agg(
        F.count("*").alias("rows"),
        F.sum("total_sales").alias("vehicles"),
        F.sum("ev_sales").alias("evs"),
        F.sum("ev_share_pct").alias("shares"),
    )
    totals_df = state_year_df.cube(*_STATE_YEAR).agg(
        F.lit(list(_GRAINS))[F.grouping_id().cast("int")].alias("grain"),
        F.sum("rows").alias("row_count"),
        F.sum("vehicles").alias("total_sales"),
        F.sum("evs").alias("ev_sales"),
        share_pct(F.sum("evs"), F.sum("vehicles")).alias("ev_share_pct"),
        (F.sum("shares") / F.sum("rows")).alias("mean_share_pct"),
    )
    return totals_df.selectExpr("grain", "* EXCEPT (grain)")


def fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the class columns into each state's yearly fuel mix, including the previous year's shares."""
    registrations_df = read_table_with_merged_schema(
        spark, data_dir, "registrations"
    ).filter("data_year IS NOT NULL")
    class_totals_df = class_totals(registrations_df, _STATE_YEAR).drop("rows")
    total_vehicles = F.sum("vehicles").over(Window.partitionBy(*_STATE_YEAR))
    prev_year_window = (
        Window.partitionBy("state", "class_name")
        .orderBy("data_year")
        .rangeBetween(-1, -1)
    )
    shares_df = class_totals_df.withColumn(
        "share_pct", share_pct(F.col("vehicles"), total_vehicles)
    )
    return shares_df.withColumn(
        "prev_share_pct", F.max("share_pct").over(prev_year_window)
    )
