"""Great-circle distances and a 3D grid index for neighbour searches.

The grid uses Cartesian coordinates rather than latitude and longitude, so the poles and the
antimeridian need no special handling. Expressions read the ``lat`` and ``lon`` columns, plus
``near_lat`` and ``near_lon`` for a second point.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Earth-centred Cartesian coordinates, in km.
AXES = {
    "x": f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * cos(radians(lon))",
    "y": f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * sin(radians(lon))",
    "z": f"{EARTH_RADIUS_KM}D * sin(radians(lat))",
}

# A cube's three indices are packed into a single id, using 21 bits each.
_AXIS_STRIDES = (1 << 42, 1 << 21, 1)


def distance_km() -> Column:
    """Return the haversine distance between the two points, in km."""
    haversine = (
        "pow(sin(radians(near_lat - lat) / 2), 2) "
        "+ cos(radians(lat)) * cos(radians(near_lat)) * pow(sin(radians(near_lon - lon) / 2), 2)"
    )
    return F.expr(f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1)))")


def cube_id(side_km: float) -> Column:
    """Return the id of the grid cube with side length ``side_km`` that contains the point."""
    terms = zip(AXES.values(), _AXIS_STRIDES, strict=True)
    return F.expr(
        " + ".join(f"floor({axis} / {side_km}D) * {stride}L" for axis, stride in terms)
    )


def neighbour_cube_offsets(side_km: float, radius_km: float) -> Column:
    """Generate a row per cube id offset needed to cover ``radius_km``, including offset zero."""
    steps = math.ceil(radius_km / side_km)
    offsets = [
        math.sumprod(shift, _AXIS_STRIDES)
        for shift in product(range(-steps, steps + 1), repeat=3)
    ]
    return F.expr(f"explode(array({', '.join(f'{offset}L' for offset in offsets)}))")
