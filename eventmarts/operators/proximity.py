"""Pairs of points within a great-circle radius, by a grid equi-join.

Positions become Cartesian kilometres and fall into cubes whose side is the
radius.  Two points within ``radius_km`` along the surface are within that
distance in a straight line too (a chord is never longer than its arc), so they
lie in the same or in neighbouring cubes.  One side is copied into its 27
neighbouring cubes, the sides are equi-joined on the cube, and the exact
haversine distance filters the candidates.  This holds across the antimeridian
and at the poles, where latitude/longitude grids break down, and it never pairs
points that are far apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.functions.geo import haversine_km, unit_vector_km


def _cells(points: DataFrame, side_km: float) -> DataFrame:
    x, y, z = unit_vector_km("lat", "lon")
    return points.select(
        "*",
        F.floor(x / side_km).alias("cx"),
        F.floor(y / side_km).alias("cy"),
        F.floor(z / side_km).alias("cz"),
    )


def pairs_within(points: DataFrame, radius_km: float = 1.0, id_col: str = "user_id", within: Sequence[str] = ()) -> DataFrame:
    """``(left_id, right_id, distance_km)`` for every pair with left < right within the radius.

    ``points`` holds ``id_col``, ``lat`` and ``lon`` (NULL positions are ignored).
    With ``within``, only points with equal values there are paired, and the result has these columns too.
    """
    if radius_km <= 0:
        raise ValueError("radius_km must be positive")
    pts = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(id_col, "lat", "lon", *within)
    cells = _cells(pts, radius_km)
    left = cells.select(
        F.col(id_col).alias("left_id"), F.col("lat").alias("lat_l"), F.col("lon").alias("lon_l"), "cx", "cy", "cz", *within
    )
    offsets = F.array(
        *[
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
            for dz in (-1, 0, 1)
        ]
    )
    right = cells.select(
        F.col(id_col).alias("right_id"),
        F.col("lat").alias("lat_r"),
        F.col("lon").alias("lon_r"),
        "cx",
        "cy",
        "cz",
        *within,
        F.explode(offsets).alias("o"),
    ).select(
        "right_id",
        "lat_r",
        "lon_r",
        (F.col("cx") + F.col("o.dx")).alias("cx"),
        (F.col("cy") + F.col("o.dy")).alias("cy"),
        (F.col("cz") + F.col("o.dz")).alias("cz"),
        *within,
    )
    joined = left.join(right, ["cx", "cy", "cz", *within]).where(F.col("left_id") < F.col("right_id"))
    dist = haversine_km("lat_l", "lon_l", "lat_r", "lon_r")
    return joined.select(*within, "left_id", "right_id", dist.alias("distance_km")).where(F.col("distance_km") <= F.lit(radius_km))
