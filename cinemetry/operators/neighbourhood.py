"""Aggregates over everything within a distance, without listing the pairs.

Points are dealt into nested cubes of three sizes.  For a centre, a cube lies
inside the radius, outside it, or across its border.  Cubes inside count as a
whole, by what was aggregated for them beforehand; those across the border are
opened, and only points of the smallest ones, and of cubes with few points, are
compared one by one.  The work for a centre so follows the cubes around it, not
the number of points in a big city.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetry.config import EARTH_RADIUS_KM
from cinemetry.functions.geo import chord_km, haversine_km

LEVELS = 2  # below the largest cubes, whose side is the radius
SHIFT = 3  # a cube's side is 2 ** SHIFT times that of the cubes in it
FEW = 16  # points that are compared one by one rather than in smaller cubes

_AXES = ("x", "y", "z")
MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


def _placed(points: DataFrame) -> DataFrame:
    """The points with their place in space, in km from the Earth's centre."""
    lat, lon = F.radians("lat"), F.radians("lon")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return points.withColumns({f"_{a}": EARTH_RADIUS_KM * p for a, p in zip(_AXES, place)})


def _cube(smallest: Column, level: int) -> Column:
    """The cube of a level that holds a smallest cube."""
    up = SHIFT * (LEVELS - level)
    return F.struct(*(F.shiftright(smallest[a], up).alias(a) for a in _AXES))


def _to_cube(side: float) -> tuple[Column, Column]:
    """Squares of the least and the greatest distance from a centre to anywhere in a cube."""
    least, most = [], []
    for a in _AXES:
        low = F.col("_cube")[a] * side - F.col(f"_{a}")
        high = low + side
        least.append(F.pow(F.greatest(low, -high, F.lit(0.0)), 2))
        most.append(F.pow(F.greatest(F.abs(low), F.abs(high)), 2))
    return sum(least[1:], least[0]), sum(most[1:], most[0])


def aggregate_within(centres: DataFrame, points: DataFrame, radius_km: float, merge: dict[str, str]) -> DataFrame:
    """For each centre, aggregates over all points at most ``radius_km`` away.

    Both inputs have ``lat`` and ``lon``.  ``merge`` names columns of ``points``
    and how they are merged: ``sum``, ``min`` or ``max``.  Returns the distinct
    centres that have a point within the radius, each with these columns.
    """
    reach = chord_km(radius_km)
    side = max(reach, 1e-6) * (1 + 1e-9)
    smallest = side / (1 << SHIFT * LEVELS)
    merged = lambda: [MERGE[how](name).alias(name) for name, how in merge.items()]
    own = _placed(points.select("lat", "lon", *merge))
    own = own.select("lat", "lon", *merge, F.struct(*(F.floor(F.col(f"_{a}") / smallest).alias(a) for a in _AXES)).alias("_smallest"))

    keys = centres.columns
    around = _placed(centres.distinct())
    home = F.struct(*(F.floor(F.col(f"_{a}") / side).alias(a) for a in _AXES))
    steps = F.array(*(F.struct(*(F.lit(s).alias(a) for a, s in zip(_AXES, (i, j, k))))
                      for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)))
    inside, opened = [], []
    across = around.withColumn("_parent", home)
    for level in range(1, LEVELS + 1):
        cubes = own.groupBy(_cube(F.col("_smallest"), level).alias("_cube")).agg(*merged(), F.count("*").alias("_points"))
        parent = F.struct(*(F.shiftright(F.col("_cube")[a], SHIFT).alias(a) for a in _AXES))
        if level == 1:  # a centre meets the large cubes around its own
            cubes = cubes.select("*", F.explode(steps).alias("_step")).withColumn(
                "_parent", F.struct(*((parent[a] + F.col("_step")[a]).alias(a) for a in _AXES))).drop("_step")
        else:
            cubes = cubes.withColumn("_parent", parent)
        least, most = _to_cube(side / (1 << SHIFT * level))
        met = across.join(cubes, "_parent").withColumns({"_least": least, "_most": most}).where(F.col("_least") <= (reach + 1e-6) ** 2)
        whole = F.col("_most") <= max(0.0, reach - 1e-6) ** 2
        inside.append(met.where(whole).select(*keys, *merge))
        rest = met.where(~whole)
        small = F.lit(True) if level == LEVELS else F.col("_points") <= FEW
        near = own.withColumnsRenamed({"lat": "_lat", "lon": "_lon"}).withColumn("_cube", _cube(F.col("_smallest"), level))
        pairs = rest.where(small).drop(*merge).join(near, "_cube")
        opened.append(pairs.where(haversine_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")) <= radius_km).select(*keys, *merge))
        across = rest.where(~small).select(*keys, *(f"_{a}" for a in _AXES), F.col("_cube").alias("_parent"))
    return reduce(DataFrame.unionAll, inside + opened).groupBy(*keys).agg(*merged())
