"""Computes the exact distance from each site to its nearest neighbour, at any density.

No single grid suits both sparse and dense areas: large cells would compare all pairs in the dense ones. So
each site first gets its own search radius, the distance to the adjacent sites along a Z-order curve, and
then probes only the cells within that radius, in a grid whose cells are about that wide. Few sites per
cell can have a radius as wide as the cell, so the number of comparisons is linear in the number of sites.
"""

from bisect import bisect
from itertools import accumulate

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
from voltatlas.operators.ordered import Lead, Lag, apply_window_functions
from voltatlas.operators.sizing import repartition_for_parallelism, get_task_row_limit
from voltatlas.storage.scratch import materialize

# Ratio of cell sizes between consecutive grid levels.
_GRID_RATIO = 4.0
# Bits per coordinate in one word of the Z-order index; two words cover a double's full precision.
_WORD_BITS = 26


def compute_nearest_distances(sites: DataFrame, within_km: float) -> DataFrame:
    """Return ``lat``, ``lon`` and ``nearest_km`` for distinct positions; null if no other is within ``within_km``."""
    queries = materialize(_with_search_radius(sites, within_km))
    points = repartition_for_parallelism(queries, *COORDINATE_COLUMNS).withColumns(
        cartesian_km()
    )
    broadcast_grids, shuffle_grids = _split_grids_by_usage(queries)
    # Every site matches itself in the join, which keeps sites without a neighbour in the result.
    pairs = F.broadcast(_explode_probe_cells(points, broadcast_grids)).join(
        _assign_grid_cells(points, broadcast_grids), "_cell"
    )
    if shuffle_grids:
        pairs = pairs.union(
            _explode_probe_cells(points, shuffle_grids).join(
                _assign_grid_cells(points, shuffle_grids).hint("merge"), "_cell"
            )
        )
    distance = great_circle_km(*map(F.col, ("lat", "lon", "_lat", "_lon")))
    min_distance = F.min(F.when(F.expr("lat != _lat OR lon != _lon"), distance))
    return pairs.groupBy(*COORDINATE_COLUMNS).agg(
        F.when(min_distance <= within_km, min_distance).alias("nearest_km")
    )


def _split_grids_by_usage(queries: DataFrame) -> tuple[list[float], list[float]]:
    """Return the cell sizes of the least used grids, whose combined queries fit in a broadcast, and of the rest.

    At most a few dozen grids are collected: one per power of the grid ratio that the radii span.
    """
    grids = sorted(
        queries.groupBy("_side").count().collect(), key=lambda grid: grid["count"]
    )
    split_index = bisect(
        list(accumulate(count for _, count in grids)),
        get_task_row_limit(queries.sparkSession) // 2,
    )
    cell_sizes = [cell_size for cell_size, _ in grids]
    return cell_sizes[:split_index], cell_sizes[split_index:]


def _explode_probe_cells(points: DataFrame, cell_sizes: list[float]) -> DataFrame:
    """For each site that probes one of the given grids, emit a row per cell in its radius (at most eight)."""
    radius = F.col("_radius")
    cell_size = F.col("_side")
    probes = points.filter(cell_size.isin(cell_sizes))
    for axis in AXES:
        probes = probes.withColumn(
            axis,
            F.explode(
                grid_cell_indices(F.col(axis) - radius, F.col(axis) + radius, cell_size)
            ),
        )
    return probes.select(
        *COORDINATE_COLUMNS, F.xxhash64(cell_size, *AXES).alias("_cell")
    )


def _assign_grid_cells(points: DataFrame, cell_sizes: list[float]) -> DataFrame:
    """Assign every site to its cell in each of the given grids."""
    cell_size = F.col("_side")
    return points.withColumn(
        "_side", F.explode(F.lit(cell_sizes).cast("array<double>"))
    ).select(
        F.col("lat").alias("_lat"),
        F.col("lon").alias("_lon"),
        F.xxhash64(
            cell_size, *[F.floor(F.col(axis) / cell_size) for axis in AXES]
        ).alias("_cell"),
    )


def _with_search_radius(sites: DataFrame, within_km: float) -> DataFrame:
    """Add ``_radius``, which bounds the nearest-neighbour search, and ``_side``, the cell size of the grid to probe."""
    scaled_lat = f"(lat + 90) / 360 * {2**_WORD_BITS}"
    scaled_lon = f"(lon + 180) / 360 * {2**_WORD_BITS}"
    z_indexed = sites.selectExpr(
        *COORDINATE_COLUMNS,
        "struct(lat, lon) AS _site",
        "floor(lat) * 1000 + floor(lon) AS _tile",
        f"{_interleave_bits(scaled_lat, scaled_lon)} AS _coarse",
        f"{_interleave_bits(f'{scaled_lat} % 1 * {2**_WORD_BITS}', f'{scaled_lon} % 1 * {2**_WORD_BITS}')} AS _fine",
    )
    with_neighbours = apply_window_functions(
        z_indexed,
        ["_tile"],
        ["_coarse", "_fine"],
        _before=Lag("_site"),
        _after=Lead("_site"),
    )
    neighbour_distances = [
        great_circle_km(
            *map(F.col, ("lat", "lon", f"{neighbour}.lat", f"{neighbour}.lon"))
        )
        for neighbour in ("_before", "_after")
    ]
    with_radius = with_neighbours.select(
        *COORDINATE_COLUMNS,
        (F.least(*neighbour_distances, F.lit(within_km)) + DISTANCE_TOLERANCE_KM).alias(
            "_radius"
        ),
    )
    return with_radius.withColumn(
        "_side", F.pow(_GRID_RATIO, F.ceil(F.log(_GRID_RATIO, F.col("_radius") * 2)))
    )


def _interleave_bits(first: str, second: str) -> str:
    """Build SQL that interleaves the bits of two numbers. Parsing binary digits as base 4 puts a zero between them."""
    first, second = (
        f"CAST(conv(bin(floor({value})), 4, 10) AS BIGINT)" for value in (first, second)
    )
    return f"{first} * 2 + {second}"
