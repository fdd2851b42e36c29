"""Physical charging sites. The station lists have one row per charger, so row counts overstate site counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.domain import COORDINATE_COLUMNS, STATION_DISTRICT_KEY
from voltatlas.functions.geo import great_circle_km, has_valid_coordinates
from voltatlas.operators.keyed import (
    get_max_row_per_key,
    join_lookup,
    with_group_aggregates,
)
from voltatlas.operators.nearest import compute_nearest_distances
from voltatlas.operators.proximity import cluster_sites
from voltatlas.operators.sizing import materialize_if_large
from voltatlas.sources.tables import read_table

# 2**15 HyperLogLog buckets give a standard error of 0.6% with a 16 kB sketch.
_SKETCH_BITS = 15


def read_located_chargers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chargers that have valid coordinates."""
    return read_table(spark, data_dir, "stations").filter(has_valid_coordinates())


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charger rows into sites, assigning each site its most frequent district."""
    chargers = read_located_chargers(spark, data_dir)
    sites = chargers.groupBy(*COORDINATE_COLUMNS).agg(
        F.count("*").alias("n_chargers"),
        F.count_distinct("operators").alias("n_operators"),
        F.sum("total_connector").alias("charging_points"),
        F.max("charger_rating").alias("max_charger_kw"),
    )
    district_counts = (
        chargers.dropna(subset=["state", "district_v1"])
        .groupBy(*COORDINATE_COLUMNS, "state", "district_v1")
        .count()
    )
    site_districts = district_counts.groupBy(*COORDINATE_COLUMNS).agg(
        F.expr("min(struct(-count, state, district_v1)) AS place")
    )
    return sites.join(site_districts, list(COORDINATE_COLUMNS), "left").selectExpr(
        *COORDINATE_COLUMNS,
        "place.state",
        "place.district_v1",
        "* EXCEPT (lat, lon, place)",
    )


def nearest_site_distance(
    spark: SparkSession, data_dir: str, within_km: float = 25.0
) -> DataFrame:
    """Compute each site's nearest-neighbour distance, flagging sites with none within ``within_km`` as isolated."""
    sites = materialize_if_large(
        read_located_chargers(spark, data_dir).select(*COORDINATE_COLUMNS).distinct()
    )
    return compute_nearest_distances(sites, within_km).withColumn(
        "isolated", F.isnull("nearest_km")
    )


def station_site_clusters(
    spark: SparkSession, data_dir: str, radius_m: float = 25.0
) -> DataFrame:
    """Cluster coordinates recorded a few metres apart into one charging location."""
    chargers = read_located_chargers(spark, data_dir)
    sites = chargers.groupBy(*COORDINATE_COLUMNS).agg(
        F.sum("total_connector").alias("points")
    )
    clustered = with_group_aggregates(
        materialize_if_large(cluster_sites(sites, radius_m / 1000)),
        ["cluster"],
        F.min(F.struct(*COORDINATE_COLUMNS)).alias("first_site"),
        F.count("*").alias("cluster_sites"),
        F.sum("points").alias("cluster_points"),
    )
    return clustered.selectExpr(
        *COORDINATE_COLUMNS,
        "first_site.lat AS cluster_lat",
        "first_site.lon AS cluster_lon",
        "cluster_sites",
        "cluster_points",
    )


def station_position_outliers(
    spark: SparkSession, data_dir: str, beyond_km: float = 250.0
) -> DataFrame:
    """Find sites far from their district's centre and flag those explained by swapped coordinates.

    The centre is the midpoint of the one-degree grid cell with the most sites in the district; unlike
    a mean, it is robust to outliers.
    """
    chargers = read_located_chargers(spark, data_dir).filter(
        "state != '' AND district_v1 != ''"
    )
    sites = materialize_if_large(
        chargers.groupBy(*STATION_DISTRICT_KEY, *COORDINATE_COLUMNS).agg(
            F.count("*").alias("n_chargers")
        )
    )
    cell_centre = {
        f"district_{name}": F.floor(name) + 0.5 for name in COORDINATE_COLUMNS
    }
    cell_counts = (
        sites.withColumns(cell_centre)
        .groupBy(*STATION_DISTRICT_KEY, *cell_centre)
        .count()
    )
    district_centres = get_max_row_per_key(
        cell_counts, STATION_DISTRICT_KEY, ["count", *cell_centre]
    ).drop("count")

    lat, lon, *centre_coords = map(F.col, (*COORDINATE_COLUMNS, *cell_centre))
    outlier_columns = {
        "distance_km": great_circle_km(lat, lon, *centre_coords),
        "swapped": (F.abs(lon) <= 90)
        & (great_circle_km(lon, lat, *centre_coords) <= beyond_km),
    }
    sites_with_centres = join_lookup(
        sites, materialize_if_large(district_centres), STATION_DISTRICT_KEY
    )
    return sites_with_centres.withColumns(outlier_columns).filter(
        F.col("distance_km") > beyond_km
    )


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sites per state and nationwide, shuffling only HyperLogLog sketches."""
    state_sketches = materialize_if_large(
        read_located_chargers(spark, data_dir)
        .groupBy("state")
        .agg(
            F.count("*").alias("n_chargers"),
            F.hll_sketch_agg(F.xxhash64(*COORDINATE_COLUMNS), _SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    by_state = state_sketches.selectExpr(
        "'state' AS grain",
        "state",
        "n_chargers",
        "hll_sketch_estimate(sketch) AS approx_sites",
    )
    nationwide = state_sketches.selectExpr(
        "'all' AS grain",
        "coalesce(sum(n_chargers), 0) AS n_chargers",
        "coalesce(hll_sketch_estimate(hll_union_agg(sketch, true)), 0) AS approx_sites",
    )
    return by_state.unionByName(nationwide, allowMissingColumns=True)
