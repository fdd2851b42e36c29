"""Geospatial expressions using a spherical Earth model.

Grids use 3D Cartesian coordinates instead of latitude and longitude, so the poles and the antimeridian
need no special handling. The Euclidean distance between two points never exceeds their great-circle
distance, so a radius search by Euclidean distance has no false negatives.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
# Added to a search radius so that floating-point error in coordinates doesn't exclude boundary points.
DISTANCE_TOLERANCE_KM = 1e-10


def has_valid_coordinates() -> Column:
    """Check that ``lat`` and ``lon`` are in range and nonzero; 0 is the sentinel for unknown."""
    return F.expr(
        "lat >= -90 AND lat <= 90 AND lon >= -180 AND lon <= 180 AND lat != 0 AND lon != 0"
    )


def cartesian_km() -> dict[str, Column]:
    """Convert ``lat`` and ``lon`` to geocentric Cartesian coordinates in km, keyed by `AXES`."""
    lat, lon = F.radians("lat"), F.radians("lon")
    xy_radius = F.cos(lat) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * F.cos(lon),
        "y": xy_radius * F.sin(lon),
        "z": F.sin(lat) * EARTH_RADIUS_KM,
    }


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance with the haversine formula, which stays accurate for nearby points."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return F.asin(F.sqrt(haversine)) * (2 * EARTH_RADIUS_KM)


def grid_cell_indices(low: Column, high: Column, cell_size: Column | float) -> Column:
    """Return the indices of the grid cells of width ``cell_size`` that overlap the interval ``[low, high]``."""
    return F.sequence(F.floor(low / cell_size), F.floor(high / cell_size))
