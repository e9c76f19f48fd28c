"""Exact spatial joins: radius search, nearest neighbours and grid cells around a point.

The joins operate on *sites* (distinct positions), so co-located stations add no extra cost.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motevault.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    cube_id,
    neighbour_cube_offsets,
    distance_km,
)
from motevault.operators.manifest import get_latest_metadata
from motevault.scratch import materialize, materialize_with_count
from motevault.session import get_task_count

SITE = ["lat", "lon"]
NEAR_SITE = ["near_lat", "near_lon"]
GRID_CELL = ["lat_index", "lon_index"]
CELLS_PER_DEGREE = 10

# Cubes with more points than this are sharded across tasks to limit skew.
POINTS_PER_SHARD = 1000

# The nearest-neighbour search starts with eight cubes that meet at the Earth's centre. Each level
# divides the side length by four, until a cube has few points or is a few millimetres wide.
_SEARCH_SIDES_KM = [8192.0 / 4**level for level in range(17)]
POINTS_PER_LEAF = 64
_BOUND_SLACK_KM = 1e-5


def get_station_positions(station_meta: DataFrame) -> DataFrame:
    """Return the positions of stations whose latest record has in-range coordinates."""
    return (
        get_latest_metadata(station_meta)
        .filter("abs(lat) <= 90 AND abs(lon) <= 180")
        .select("station", *SITE, "elevation")
    )


def with_near_prefix(points: DataFrame) -> DataFrame:
    """Prefix the coordinate columns with ``near_`` for the right side of a spatial join."""
    return points.withColumnsRenamed(dict(zip(SITE, NEAR_SITE, strict=True)))


def join_within_radius(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    shard_size: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Join ``points`` to all ``targets`` (as ``near_lat``, ``near_lon``) within the radius.

    Each point is compared only with targets in the same or an adjacent cube.
    """
    indexed = targets.withColumn("cube", cube_id(radius_km))
    shard_counts = indexed.groupBy("cube").agg(
        F.expr(f"ceil(count(*) / {shard_size}) AS shards")
    )
    sharded = indexed.join(shard_counts, "cube").selectExpr(
        "* EXCEPT (shards)", "pmod(xxhash64(lat, lon), shards) AS shard"
    )
    probes = (
        points.withColumn("offset", neighbour_cube_offsets(radius_km, radius_km))
        .withColumn("cube", cube_id(radius_km) + F.col("offset"))
        # The optimizer ignores the fan-out from the offsets and might broadcast the exploded side.
        .join(shard_counts.hint("shuffle_hash"), "cube")
        .selectExpr(
            "* EXCEPT (offset, shards)", "explode(sequence(0L, shards - 1)) AS shard"
        )
        .repartition(get_task_count(points.sparkSession), "cube", "shard")
    )
    return (
        probes.join(with_near_prefix(sharded), ["cube", "shard"])
        .filter(distance_km() <= radius_km)
        .drop("cube", "shard")
    )


def find_nearest_candidates(
    sites: DataFrame, targets: DataFrame, k: int, leaf_size: int = POINTS_PER_LEAF
) -> DataFrame:
    """Return a few ``targets`` per site, guaranteed to include its ``k`` nearest and any ties.

    Runs a branch-and-bound search level by level for all sites at once. A cube with at least ``k``
    points gives an upper bound on the search distance, and cubes beyond it are pruned. A site in a
    dense area therefore searches only nearby cubes, and a remote site only the nearest edge of the
    network.
    """
    coordinates = [f"{formula} AS {axis}" for axis, formula in AXES.items()]
    points = with_near_prefix(targets.selectExpr("*", *coordinates))
    octants = ", ".join(
        f"array({x}L, {y}L, {z}L)" for x, y, z in product((-1, 0), repeat=3)
    )
    unbounded = sites.selectExpr(*SITE, *coordinates, "double('inf') AS bound")
    frontier = materialize(
        unbounded.withColumn("parent", F.expr(f"explode(array({octants}))"))
    )

    candidates_by_level = []
    for parent_side, side in zip(_SEARCH_SIDES_KM, _SEARCH_SIDES_KM[1:], strict=False):
        indexed = points.withColumns(
            {"parent": _cube_index(parent_side), "cube": _cube_index(side)}
        )
        is_leaf = (F.col("points") <= leaf_size) | F.lit(side == _SEARCH_SIDES_KM[-1])
        subcubes, non_leaf_count = materialize_with_count(
            _prune_subcubes(frontier, indexed, k), where=~is_leaf
        )
        leaves = subcubes.filter(is_leaf).select(*SITE, "cube")
        candidates_by_level.append(
            leaves.join(indexed, "cube").drop("cube", "parent", *AXES)
        )
        if not non_leaf_count:
            break
        frontier = subcubes.filter(~is_leaf).selectExpr(
            *SITE, *AXES, "bound", "cube AS parent"
        )
    return reduce(DataFrame.union, candidates_by_level)


def find_grid_cells_within_radius(sites: DataFrame, radius_km: float) -> DataFrame:
    """Pair each site with every grid cell centred within the radius, and add ``distance_km``."""
    radius_rad = radius_km / EARTH_RADIUS_KM
    radius_deg = math.degrees(radius_rad)
    scale = CELLS_PER_DEGREE
    half_width = f"""
        if(abs(lat) + {radius_deg}D >= 90, 180,
           degrees(asin(least({math.sin(radius_rad)}D / cos(radians(lat)), 1))))"""
    grid_rows = f"""sequence(
        greatest(floor((lat - {radius_deg}D) * {scale}), {-90 * scale}),
        least(floor((lat + {radius_deg}D) * {scale}), {90 * scale - 1}))"""
    grid_columns = f"""sequence(
        floor((lon - half_width) * {scale}),
        least(floor((lon + half_width) * {scale}),
              floor((lon - half_width) * {scale}) + {360 * scale - 1}))"""
    return (
        sites.selectExpr(
            "*", f"{half_width} AS half_width", f"explode({grid_rows}) AS grid_row"
        )
        .selectExpr("*", f"explode({grid_columns}) AS grid_column")
        .selectExpr(
            *sites.columns,
            "int(grid_row) AS lat_index",
            f"int(pmod(grid_column + {180 * scale}, {360 * scale}) - {180 * scale}) AS lon_index",
            f"(lat_index + 0.5D) / {scale} AS near_lat",
            f"(lon_index + 0.5D) / {scale} AS near_lon",
        )
        .withColumn("distance_km", distance_km())
        .filter(F.col("distance_km") <= radius_km)
        .drop(*NEAR_SITE)
    )


def inverse_distance_mean(value: str) -> Column:
    """Return a mean weighted by ``stations`` and inverse squared ``distance_km`` (minimum 1 km)."""
    weight = "pow(greatest(distance_km, 1), -2)"
    return F.expr(f"sum({weight} * stations * {value}) / sum({weight} * stations)")


def _cube_index(side_km: float) -> Column:
    return F.expr(f"array({', '.join(f'floor({axis} / {side_km}D)' for axis in AXES)})")


def _prune_subcubes(
    frontier: DataFrame, indexed_points: DataFrame, k: int
) -> DataFrame:
    """Return the subcubes of each site's frontier that could contain any of its ``k`` nearest."""
    bounding_boxes = indexed_points.groupBy("parent", "cube").agg(
        F.expr("count(*) AS points"),
        *(
            F.expr(f"{agg}({axis}) AS {axis}_{agg}")
            for axis in AXES
            for agg in ("min", "max")
        ),
    )
    min_dist_sq = " + ".join(
        f"pow(greatest({a}_min - {a}, {a} - {a}_max, 0), 2)" for a in AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({a}_max - {a}, {a} - {a}_min), 2)" for a in AXES
    )
    upper_bound = f"min(if(points >= {k}, sqrt({max_dist_sq}), NULL)) OVER (PARTITION BY lat, lon)"
    within_bound = f"gap <= bound + {_BOUND_SLACK_KM}"
    return (
        frontier.join(bounding_boxes, "parent")
        .withColumn("gap", F.expr(f"sqrt({min_dist_sq})"))
        .filter(within_bound)
        .withColumn("bound", F.expr(f"least(bound, {upper_bound})"))
        .filter(within_bound)
        .select(*SITE, *AXES, "bound", "cube", "points")
    )
