"""Name-based matching of station districts to registration offices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.domain import OFFICE_KEY, SNAPSHOT_YEAR, STATION_DISTRICT_KEY
from voltatlas.functions.names import match_key
from voltatlas.functions.numbers import safe_ratio
from voltatlas.operators.containment import containment_join
from voltatlas.operators.keyed import join_lookup
from voltatlas.operators.sizing import materialize_if_large
from voltatlas.plans.gold.market import match_station_districts
from voltatlas.plans.market.panel import read_shares
from voltatlas.sources.tables import read_table
from voltatlas.storage.scratch import materialize

# Identifies a station district by its cleaned state and district names.
DISTRICT_KEY = ("state_key", "district_key")


def read_current_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per office in the snapshot year, with its maximum ``ev_sales``."""
    current_shares = read_shares(spark, data_dir).filter(
        F.col("data_year") == SNAPSHOT_YEAR
    )
    return current_shares.groupBy(*OFFICE_KEY).agg(F.max("ev_sales").alias("ev_sales"))


def aggregate_by_cleaned_district(stations: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``n_stations`` and ``charging_points`` by `DISTRICT_KEY` and ``extra_keys``, dropping blank names."""
    raw_totals = stations.groupBy(*STATION_DISTRICT_KEY, *extra_keys).agg(
        F.count("*").alias("rows"), F.sum("total_connector").alias("points")
    )
    cleaned = raw_totals.withColumns(
        {"state_key": match_key("state"), "district_key": match_key("district_v1")}
    )
    totals = cleaned.groupBy(*DISTRICT_KEY, *extra_keys).agg(
        F.sum("rows").alias("n_stations"), F.sum("points").alias("charging_points")
    )
    # Materialize to stop Spark pushing key filters down to the scan, which would clean names for every charger.
    return materialize(totals).filter("state_key != '' AND district_key != ''")


def match_offices_to_districts(offices: DataFrame, districts: DataFrame) -> DataFrame:
    """Join each of the distinct ``offices`` to at most one cleaned station district.

    If an office's cleaned names contain several district names, the longest is chosen as the most
    specific: 'northvel' is preferred over 'vel'.
    """
    cleaned = offices.withColumns(
        {"office_state": match_key("state"), "office_key": match_key("district")}
    )
    candidates = containment_join(
        cleaned,
        districts,
        [("office_state", "state_key"), ("office_key", "district_key")],
    )
    sort_key = F.expr(
        "struct(-length(district_key), -length(state_key), district_key, state_key)"
    )
    best_match = F.min_by(F.struct(*districts.columns), sort_key).alias("best")
    return (
        candidates.groupBy(*offices.columns)
        .agg(best_match)
        .select(*offices.columns, "best.*")
    )


def station_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each station district matches zero, one or multiple offices in the gold snapshot."""
    stations = read_table(spark, data_dir, "stations")
    districts = materialize_if_large(
        stations.groupBy(*STATION_DISTRICT_KEY).agg(
            F.sum("total_connector").alias("charging_points")
        )
    )
    offices = read_current_offices(spark, data_dir).select(*OFFICE_KEY)
    matches = match_station_districts(
        offices, districts.select(*STATION_DISTRICT_KEY), how="inner"
    )
    match_counts = matches.groupBy(
        F.col("station_state").alias("state"), "district_v1"
    ).count()
    return join_lookup(districts, match_counts, STATION_DISTRICT_KEY).selectExpr(
        *districts.columns,
        "coalesce(count, 0) AS matched_offices",
        "CASE WHEN count > 1 THEN 'shared' WHEN count = 1 THEN 'single' ELSE 'unmatched' END AS status",
    )


def station_state_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station state spellings that match no office in the gold snapshot, with suggested corrections.

    ``suggested_state`` is the longest office state name contained in the spelling after both are cleaned.
    """
    station_states = materialize(
        read_table(spark, data_dir, "stations")
        .groupBy("state")
        .agg(
            F.count("*").alias("n_chargers"),
            F.sum("total_connector").alias("charging_points"),
        )
    )
    office_states = materialize(
        read_current_offices(spark, data_dir)
        .selectExpr("state AS office_state")
        .distinct()
    )
    matched = containment_join(
        office_states, station_states, [("office_state", "state")], "inner"
    )
    unmatched = station_states.join(
        matched.select("state"), "state", "left_anti"
    ).withColumn("key", match_key("state"))
    candidates = office_states.withColumn(
        "office_key", match_key("office_state")
    ).filter("office_key != ''")
    suggestion = F.expr(
        "min_by(office_state, struct(-length(office_key), office_state)) AS suggested_state"
    )
    return (
        containment_join(unmatched, candidates, [("key", "office_key")])
        .groupBy(*station_states.columns)
        .agg(suggestion)
    )


def district_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each current office to at most one station district, using cleaned names on both sides."""
    districts = aggregate_by_cleaned_district(read_table(spark, data_dir, "stations"))
    offices = read_current_offices(spark, data_dir).select(*OFFICE_KEY)
    return match_offices_to_districts(offices, districts).fillna(
        0, ["n_stations", "charging_points"]
    )


def city_demand_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each district's current EV registrations to its cities in proportion to their charging points."""
    keys = list(DISTRICT_KEY)
    cities = aggregate_by_cleaned_district(
        read_table(spark, data_dir, "stations"), "city_village"
    )
    districts = cities.groupBy(*keys).agg(
        F.sum("charging_points").alias("district_points")
    )
    matched = match_offices_to_districts(
        read_current_offices(spark, data_dir), districts.select(*keys)
    )
    demand = matched.groupBy(*keys).agg(F.sum("ev_sales").alias("demand"))
    ev_sales = F.zeroifnull("demand")
    points = F.col("charging_points")
    return join_lookup(
        cities, materialize_if_large(districts.join(demand, keys, "left")), keys
    ).select(
        *keys,
        F.col("city_village").alias("city"),
        points.alias("city_points"),
        ev_sales.alias("district_ev_sales"),
        safe_ratio(ev_sales.cast("double") * points, F.col("district_points")).alias(
            "allocated_ev_sales"
        ),
    )
