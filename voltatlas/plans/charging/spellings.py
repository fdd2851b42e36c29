"""Fuzzy matching and alias resolution for district names in the station lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.operators.components import connected_components
from voltatlas.operators.edit_distance import find_closest_names
from voltatlas.operators.keyed import with_group_aggregates
from voltatlas.operators.sizing import materialize_if_large
from voltatlas.sources.tables import read_table
from voltatlas.storage.scratch import materialize


def district_fuzzy_match(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest standard district name in the same state for each non-standard name."""
    pairs = _read_name_pairs(spark, data_dir)
    reference_names = pairs.selectExpr(
        "state", "district_v2 AS name", "0 AS count", "true AS is_standard"
    )
    raw_names = pairs.selectExpr(
        "state", "district_v1 AS name", "count", "false AS is_standard"
    )
    by_name = (
        reference_names.union(raw_names).filter("name != ''").groupBy("state", "name")
    )
    names = materialize(
        by_name.agg(
            F.sum("count").alias("n_rows"),
            F.bool_or("is_standard").alias("is_standard"),
        )
    )
    standard_names = names.filter("is_standard").select("state", "name")
    nonstandard_names = materialize_if_large(
        names.filter("NOT is_standard").drop("is_standard")
    )
    suggestions = find_closest_names(
        nonstandard_names.drop("n_rows"), standard_names, ["state"], max_edits
    )
    return nonstandard_names.join(
        suggestions, ["state", "name"], "left"
    ).withColumnsRenamed({"name": "district_v1", "closest": "suggested_district"})


def district_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the district names that the station lists link within a state, directly or transitively."""
    pairs = _read_name_pairs(spark, data_dir)
    edges = pairs.filter(
        "district_v1 != '' AND district_v2 != '' AND district_v1 != district_v2"
    )
    components = connected_components(
        edges.select(
            _build_node_id("district_v1").alias("a"),
            _build_node_id("district_v2").alias("b"),
        )
    )
    names = (
        pairs.selectExpr(
            "state", "explode(array(district_v1, district_v2)) AS district_name"
        )
        .filter("district_name != ''")
        .distinct()
        .withColumn("node", _build_node_id("district_name"))
    )
    grouped = names.join(components, "node", "left").selectExpr(
        "state", "district_name", "coalesce(component, node) AS component"
    )
    aggregates = F.min("district_name").alias("group_name"), F.count("*").alias(
        "group_size"
    )
    return with_group_aggregates(
        materialize_if_large(grouped), ["component"], *aggregates
    ).drop("component")


def _read_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair of raw and standard district names per state in a single pass over the stations."""
    stations = read_table(spark, data_dir, "stations").filter("state IS NOT NULL")
    return materialize(stations.groupBy("state", "district_v1", "district_v2").count())


def _build_node_id(name_column: str) -> Column:
    """Build a node ID from the state and name; the length prefix prevents collisions between pairs."""
    return F.concat_ws(":", F.length("state"), "state", name_column)
