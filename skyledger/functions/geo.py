"""Geospatial distances in 3D Cartesian coordinates, which are continuous at the antimeridian and the poles."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def build_xyz_struct(component_fn: Callable[[str], Column]) -> Column:
    """Build a struct of ``x``, ``y`` and ``z`` by calling ``component_fn`` for each axis."""
    return F.struct(*[component_fn(axis).alias(axis) for axis in AXES])


def to_cartesian(latitude: str, longitude: str) -> Column:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in kilometres."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    unit_vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    return build_xyz_struct(lambda axis: unit_vector[axis] * EARTH_RADIUS_KM)


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(great_circle_km / (2 * EARTH_RADIUS_KM))


def _euclidean_norm(component_fn: Callable[[str], Column]) -> Column:
    x, y, z = map(component_fn, AXES)
    return F.sqrt(x * x + y * y + z * z)


def distance(point: Column, other: Column) -> Column:
    return _euclidean_norm(lambda axis: point[axis] - other[axis])


def min_distance_to_box(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return the minimum distance from a point to the bounding box with corners ``box_min`` and ``box_max``."""
    return _euclidean_norm(
        lambda axis: F.greatest(
            box_min[axis] - point[axis], point[axis] - box_max[axis], F.lit(0.0)
        )
    )


def max_distance_to_box(point: Column, box_min: Column, box_max: Column) -> Column:
    return _euclidean_norm(
        lambda axis: F.greatest(
            point[axis] - box_min[axis], box_max[axis] - point[axis]
        )
    )
