"""Fixed-radius neighbour search over cities, without materializing every pair.

Cities with identical coordinates form one *site*. Sites are indexed in a grid whose cell width is
the radius, so each site is compared only with its own and adjacent cells. A cell entirely within a
site's radius is matched as a single *patch*; a dense cell that crosses the boundary is subdivided
and checked again. Pairwise distances are computed only in sparse cells along the boundary. As a
result, the number of patches per site grows with the square root of its neighbour count.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.functions.columns import let, explode_if
from skyledger.functions.json_text import json_number
from skyledger.functions.payload import extract_top_level_fields
from skyledger.operators.versions import get_current_payloads
from skyledger.session import checkpoint

NEIGHBOUR_RADIUS_KM = 50.0
MAX_SPARSE_CELL_SITES = 8

_CELL_SUBDIVISIONS = 3
_MAX_GRID_LEVELS = 20


@dataclass(frozen=True)
class Neighbourhoods:
    """Neighbour search results as patches (sets of sites). Each site is also a singleton patch with the same id."""

    sites: DataFrame
    """``city``, ``site``: maps each city to its site."""
    members: DataFrame
    """``patch``, ``site``: the sites that make up each patch."""
    reach: DataFrame
    """``site``, ``patch``: disjoint patches covering exactly the sites within the radius, including the site itself."""


def extract_city_positions(payloads: DataFrame) -> DataFrame:
    """Extract ``city``, ``lat`` and ``lon`` from each current payload with numeric, in-range coordinates."""
    position = let(
        extract_top_level_fields("raw_json", "latitude", "longitude"),
        lambda fields: F.struct(
            json_number(fields["latitude"]).alias("lat"),
            json_number(fields["longitude"]).alias("lon"),
        ),
    )
    valid_position = explode_if(
        position,
        lambda coords: (F.abs(coords["lat"]) <= 90) & (F.abs(coords["lon"]) <= 180),
    )
    return (
        get_current_payloads(payloads)
        .select("city", valid_position.alias("place"))
        .select("city", "place.*")
    )


def find_neighbourhoods(
    positions_df: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    crowd: int = MAX_SPARSE_CELL_SITES,
) -> Neighbourhoods:
    """Compute the exact neighbourhood of each position. Cells with more than ``crowd`` sites count as dense."""
    radius = geo.chord_km(radius_km)
    positions_df = checkpoint(positions_df)
    points_df = checkpoint(
        positions_df.select("lat", "lon")
        .distinct()
        .withColumns(
            {
                "site": F.monotonically_increasing_id(),
                "point": geo.to_cartesian("lat", "lon"),
            }
        )
    )

    member_dfs = [points_df.select(F.col("site").alias("patch"), "site")]
    reach_dfs = []
    frontier_df = points_df.select(
        "site",
        "point",
        F.explode(_adjacent_cells(_grid_cell(radius, 0))).alias("parent"),
    )
    for level in range(_MAX_GRID_LEVELS):
        indexed_df = points_df.withColumns(
            {
                "cell": _grid_cell(radius, level),
                "parent": _grid_cell(radius, max(level - 1, 0)),
            }
        )
        is_sparse = (F.col("size") <= crowd) | F.lit(level == _MAX_GRID_LEVELS - 1)
        candidates_df = checkpoint(
            _join_candidate_cells(
                frontier_df, _summarise_cells(indexed_df, level), radius, is_sparse
            )
        )

        reach_dfs.append(
            _find_sites_within_radius(
                candidates_df.filter(F.col("kind") == "sparse"), indexed_df, radius
            )
        )
        contained_df = candidates_df.filter(F.col("kind") == "whole")
        reach_dfs.append(contained_df.select("site", "patch"))
        member_dfs.append(
            indexed_df.join(
                contained_df.select("cell", "patch").distinct(), "cell"
            ).select("patch", "site")
        )
        frontier_df = candidates_df.filter(F.col("kind") == "straddling").select(
            "site", "point", F.col("cell").alias("parent")
        )
        if not frontier_df.count():
            break

    return Neighbourhoods(
        sites=positions_df.join(points_df, ["lat", "lon"]).select("city", "site"),
        members=checkpoint(reduce(DataFrame.union, member_dfs)),
        reach=reduce(DataFrame.union, reach_dfs),
    )


def _grid_cell(radius: float, level: int) -> Column:
    return geo.build_xyz_struct(
        lambda axis: F.floor(F.col("point")[axis] / radius * _CELL_SUBDIVISIONS**level)
    )


def _adjacent_cells(cell: Column) -> Column:
    offsets = F.expr(
        f"array({', '.join(f'array{offset}' for offset in itertools.product((-1, 0, 1), repeat=3))})"
    )
    return F.transform(
        offsets,
        lambda offset: geo.build_xyz_struct(
            lambda axis: cell[axis] + offset[geo.AXES.index(axis)]
        ),
    )


def _summarise_cells(indexed_df: DataFrame, level: int) -> DataFrame:
    """Compute each cell's site count, bounding box and patch id (negative, to avoid colliding with site ids)."""
    return indexed_df.groupBy("parent", "cell").agg(
        F.count("*").alias("size"),
        geo.build_xyz_struct(lambda axis: F.min(F.col("point")[axis])).alias("low"),
        geo.build_xyz_struct(lambda axis: F.max(F.col("point")[axis])).alias("high"),
        (-1 - (F.min("site") * _MAX_GRID_LEVELS + level)).alias("patch"),
    )


def _join_candidate_cells(
    frontier_df: DataFrame, cells_df: DataFrame, radius: float, is_sparse: Column
) -> DataFrame:
    point_and_bounds = F.col("point"), F.col("low"), F.col("high")
    is_contained = (F.col("size") > 1) & (
        geo.max_distance_to_box(*point_and_bounds) <= radius
    )
    cell_kind = (
        F.when(is_contained, "whole").when(is_sparse, "sparse").otherwise("straddling")
    )
    return (
        frontier_df.join(cells_df, "parent")
        .filter(geo.min_distance_to_box(*point_and_bounds) <= radius)
        .select("site", "point", "cell", "patch", cell_kind.alias("kind"))
    )


def _find_sites_within_radius(
    sparse_cells_df: DataFrame, indexed_df: DataFrame, radius: float
) -> DataFrame:
    candidate_sites_df = indexed_df.select(
        "cell", F.col("site").alias("patch"), F.col("point").alias("other")
    )
    return (
        sparse_cells_df.select("site", "point", "cell")
        .join(candidate_sites_df, "cell")
        .filter(geo.distance(F.col("point"), F.col("other")) <= radius)
        .select("site", "patch")
    )
