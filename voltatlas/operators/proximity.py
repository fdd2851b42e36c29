"""Single-linkage clustering of sites by distance, without enumerating all neighbour pairs.

Grid cells are small enough that all sites in a cell are neighbours, so each cell is one graph node
regardless of its density. Two nearby cells are linked if any pair of their sites is within the radius.
A sample site and the bounding box of each cell resolve most cell pairs; the rest are repeatedly split
into smaller boxes until they are resolved.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltatlas.domain import COORDINATE_COLUMNS
from voltatlas.functions.geo import (
    AXES,
    DISTANCE_TOLERANCE_KM,
    cartesian_km,
    great_circle_km,
    grid_cell_indices,
)
from voltatlas.operators.components import connected_components
from voltatlas.operators.sizing import materialize_if_large, repartition_for_parallelism
from voltatlas.storage.scratch import materialize

# Cell width, in radii, of the coarse grid used to join nearby cells. The number of fine cells in each is bounded.
_NEIGHBOURHOOD_RADII = 6
# Unresolved boxes with at most this many sites are split into single sites; larger ones into smaller boxes.
_SMALL_BOX_MAX_SITES = 16
_SPLITS_PER_AXIS = 4


def cluster_sites(sites: DataFrame, radius_km: float) -> DataFrame:
    """Add an arbitrary ``cluster`` ID to distinct positions; neighbours are at most ``radius_km`` apart."""
    cell_size_km = 0.99 * radius_km / math.sqrt(len(AXES))
    cell_id = F.concat_ws(":", *[F.floor(F.col(axis) / cell_size_km) for axis in AXES])
    gridded_sites = materialize(
        sites.withColumns(cartesian_km()).withColumn("_cell", cell_id)
    )
    box_sites = gridded_sites.selectExpr("_cell AS box", *COORDINATE_COLUMNS, *AXES)
    clusters = materialize_if_large(
        connected_components(_find_linked_cells(box_sites, radius_km))
    ).toDF("_cell", "cluster")
    return gridded_sites.join(clusters, "_cell", "left").select(
        *sites.columns, F.coalesce("cluster", "_cell").alias("cluster")
    )


def _find_linked_cells(box_sites: DataFrame, radius_km: float) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) connected by at least one pair of neighbouring sites."""
    edges = []
    pairs = _find_candidate_cell_pairs(_compute_bounding_boxes(box_sites), radius_km)
    while True:
        pairs = materialize(_filter_candidate_links(pairs, radius_km))
        edges.append(pairs.filter("linked").select("a", "b"))
        unresolved_pairs = pairs.filter("NOT linked").join(
            edges[-1], ["a", "b"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.union, edges)
        box_sites = materialize(_split_boxes(box_sites, unresolved_pairs))
        child_boxes = _compute_bounding_boxes(box_sites, "parent")
        pairs = (
            unresolved_pairs.selectExpr(
                "a", "b", "first.box AS first_parent", "second.box AS second_parent"
            )
            .join(child_boxes.toDF("first_parent", "first"), "first_parent")
            .join(child_boxes.toDF("second_parent", "second"), "second_parent")
        )


def _compute_bounding_boxes(box_sites: DataFrame, *keys: str) -> DataFrame:
    """Return one row per box: ``keys`` and a struct of its ID, site count, bounds and one sample site."""
    bounds = ", ".join(
        f"min({axis}) AS {axis}_low, max({axis}) AS {axis}_high" for axis in AXES
    )
    summary = f"struct(box, count(*) AS sites, {bounds}, min(struct(lat, lon)) AS sample) AS summary"
    return box_sites.groupBy(*keys, "box").agg(F.expr(summary)).drop("box")


def _find_candidate_cell_pairs(cells: DataFrame, radius_km: float) -> DataFrame:
    """Return the unique pairs of cells that may contain neighbouring sites."""
    cell_size_km = _NEIGHBOURHOOD_RADII * radius_km
    probes = indexed_cells = repartition_for_parallelism(cells, "summary.box")
    for axis in AXES:
        low = F.col(f"summary.{axis}_low")
        high = F.col(f"summary.{axis}_high")
        # Each box is indexed by its lower corner, which is less than 0.6 radii from any of its sites per axis.
        probe_indices = grid_cell_indices(
            low - 1.6 * radius_km,
            high + radius_km + DISTANCE_TOLERANCE_KM,
            cell_size_km,
        )
        probes = probes.withColumn(axis, F.explode(probe_indices))
        indexed_cells = indexed_cells.withColumn(axis, F.floor(low / cell_size_km))
    pairs = probes.toDF("first", *AXES).join(
        indexed_cells.toDF("second", *AXES).hint("merge"), list(AXES)
    )
    return pairs.selectExpr(
        "first.box AS a", "second.box AS b", "first", "second"
    ).filter("a < b")


def _filter_candidate_links(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Keep the box pairs that are ``linked`` by their sample sites or could be linked by other sites."""
    sample_coords = [
        F.col(f"{box}.sample.{coord}")
        for box in ("first", "second")
        for coord in COORDINATE_COLUMNS
    ]
    squared_gaps = [
        f"pow(greatest(first.{a}_low - second.{a}_high, second.{a}_low - first.{a}_high, 0), 2)"
        for a in AXES
    ]
    within_radius = (
        f"sqrt({' + '.join(squared_gaps)}) <= {radius_km + DISTANCE_TOLERANCE_KM}D"
    )
    is_splittable = f"{_box_extent_sql('first')} + {_box_extent_sql('second')} > 0"
    is_linked = (great_circle_km(*sample_coords) <= radius_km).alias("linked")
    return pairs.select("a", "b", "first", "second", is_linked).filter(
        f"{within_radius} AND (linked OR {is_splittable})"
    )


def _split_boxes(box_sites: DataFrame, unresolved_pairs: DataFrame) -> DataFrame:
    """Assign each site in an unresolved box to a child ``box``, keeping the previous box ID as ``parent``."""
    boxes = unresolved_pairs.selectExpr(
        "explode(array(first, second)) AS whole"
    ).distinct()
    child_indices = [
        f"floor(try_divide({a} - whole.{a}_low, {_box_extent_sql('whole')}) * {_SPLITS_PER_AXIS})"
        for a in AXES
    ]
    child_id = f"if(whole.sites <= {_SMALL_BOX_MAX_SITES}, concat_ws(',', lat, lon), concat({', '.join(child_indices)}))"
    return box_sites.join(boxes, F.expr("box = whole.box")).selectExpr(
        "box AS parent",
        f"concat_ws('/', box, {child_id}) AS box",
        *COORDINATE_COLUMNS,
        *AXES,
    )


def _box_extent_sql(box: str) -> str:
    return f"greatest({', '.join(f'{box}.{axis}_high - {box}.{axis}_low' for axis in AXES)})"
