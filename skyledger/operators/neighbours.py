"""Fixed-radius neighbour search over cities, without enumerating all pairs.

A dense cluster of n cities has O(n^2) pairs, so each city is instead linked to *groups*: bounding
boxes of cities that lie entirely within its radius. Only boxes that partially overlap the radius
are subdivided. A job aggregates each group once and propagates the aggregates along the links,
which still gives an exact result.

Positions are 3D Cartesian points and distances are chord lengths, so the poles and the
antimeridian need no special handling.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count, product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import collect_sorted
from skyledger.operators.frames import union_all
from skyledger.operators.skew import skew_join
from skyledger.session import materialize

EARTH_RADIUS_KM = 6371.0

# Once no partially overlapping box has more cities than this, positions are tested individually.
SMALL_GROUP_THRESHOLD = 32

_AXES = ("x", "y", "z")
_SPLIT_FACTOR = 4
_MAX_DEPTH = 12
_INDEX_BITS = 21


@dataclass(frozen=True)
class Neighbourhoods:
    """Neighbour search result. A city's linked groups contain it and each neighbour exactly once.

    `cities` has `city_name`, the `groups` it belongs to, and its `cell`: a cube small enough that
    all cities in it are neighbours. `links` has `city_name`, `cell`, a linked `group` and the
    `group_cell` containing that group. `is_dense` is true if any search radius partially overlaps
    a dense cluster.
    """

    cities: DataFrame
    links: DataFrame
    is_dense: bool

    def circles(self) -> DataFrame:
        """Return each city's `circle`, a hash shared by cities with the same neighbours."""
        digest = F.sha2(F.concat_ws(" ", collect_sorted("group")), 256)
        return self.links.groupBy("city_name").agg(F.unhex(digest).alias("circle"))


def find_neighbourhoods(
    positions: DataFrame, radius_km: float, few_cities: int = SMALL_GROUP_THRESHOLD
) -> Neighbourhoods:
    """Link cities (`city_name`, `lat`, `lon`) within a great-circle distance of `radius_km`."""
    chord_radius = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    cell_side = chord_radius / 2
    points = materialize(
        _with_cartesian_coordinates(positions).withColumn(
            "cell", _pack_indices(_grid_indices(cell_side))
        )
    )

    # The search area spans at most two cubes per axis when the cube side equals its diameter.
    search_side = cell_side * _SPLIT_FACTOR
    corner = _grid_indices(search_side, shift=-0.5)
    cubes = [
        _box_id(0, map(add, corner, offsets)) for offsets in product((0, 1), repeat=3)
    ]
    candidates = points.withColumn("parent", F.explode(F.array(*cubes)))

    group_keys = [_box_id(0, _grid_indices(search_side))]
    links = []
    group_by_position = False
    for depth in count(1):
        box = _box_id(depth, _grid_indices(search_side / _SPLIT_FACTOR**depth))
        group_keys.append(F.concat_ws(",", "lat", "lon") if group_by_position else box)
        overlaps = materialize(
            _find_intersecting_groups(
                candidates, points, *group_keys[-2:], chord_radius
            )
        )
        links.append(
            overlaps.filter("is_whole").select(
                "city_name", "cell", "group", "group_cell"
            )
        )
        partial_overlaps = overlaps.filter(~F.col("is_whole"))
        max_group_size = (
            None
            if group_by_position
            else partial_overlaps.agg(F.max("size")).first()[0]
        )
        if max_group_size is None:
            break
        candidates = partial_overlaps.select(
            *points.columns, F.col("group").alias("parent")
        )
        group_by_position = max_group_size <= few_cities or depth == _MAX_DEPTH

    cities = points.select(
        "city_name", "cell", F.array(*group_keys[1:]).alias("groups")
    )
    return Neighbourhoods(cities, union_all(links), is_dense=depth > 2)


def tile_of(cell: Column, bits: int = 5) -> Column:
    """Return the id of the tile containing `cell`. A tile is a cube of 2**`bits` cells per side."""
    low_bits = sum(
        ((1 << bits) - 1) << (axis * _INDEX_BITS) for axis in range(len(_AXES))
    )
    return cell.bitwiseOR(low_bits)


def _find_intersecting_groups(
    candidates: DataFrame,
    points: DataFrame,
    parent_key: Column,
    group_key: Column,
    chord_radius: float,
) -> DataFrame:
    """Pair each city with the groups in its candidate `parent` boxes that overlap its radius."""
    groups = points.groupBy(parent_key.alias("parent"), group_key.alias("group")).agg(
        F.count("*").alias("size"),
        F.min("cell").alias("group_cell"),
        *[F.min(axis).alias(f"min_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"max_{axis}") for axis in _AXES],
    )
    offsets = [f"min_{axis} - {axis}, {axis} - max_{axis}" for axis in _AXES]
    min_dist_sq = F.expr(
        " + ".join(f"pow(greatest({offset}, 0), 2)" for offset in offsets)
    )
    max_dist_sq = F.expr(" + ".join(f"pow(least({offset}), 2)" for offset in offsets))
    is_contained = (max_dist_sq <= chord_radius**2).alias("is_whole")
    return (
        skew_join(candidates, groups, ["parent"], ["city_name"])
        .filter(min_dist_sq <= chord_radius**2)
        .select(*points.columns, "group", "group_cell", "size", is_contained)
    )


def _with_cartesian_coordinates(positions: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    coordinates = [
        (component * EARTH_RADIUS_KM).alias(axis)
        for axis, component in zip(_AXES, unit_vector)
    ]
    return positions.select("city_name", "lat", "lon", *coordinates)


def _grid_indices(side: float, shift: float = 0.0) -> list[Column]:
    return [F.floor(F.col(axis) / side + shift) for axis in _AXES]


def _box_id(depth: int, indices: Iterable[Column]) -> Column:
    return F.concat_ws(":", F.lit(depth), *indices)


def _pack_indices(indices: list[Column]) -> Column:
    bias = 1 << (_INDEX_BITS - 1)
    return sum(
        F.shiftleft(index + bias, axis * _INDEX_BITS)
        for axis, index in enumerate(indices)
    )
