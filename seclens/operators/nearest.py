"""The place nearest to a point, found through a grid around the whole globe.

Points and places are put on the unit sphere in space, where neither the date line nor the poles matter and where the
straight distance orders places as the distance on the ground does. The cube around the sphere is cut into cells, and these into
smaller ones. A point keeps only the cells that may hold its nearest place and goes on to their parts, so it compares
itself with few places, near or remote.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclens.runtime import cut_lineage, join_lookup

EARTH_RADIUS_KM = 6371.0
TIE_KM = 0.001
# Times that the cube is halved along each side: the smallest cells are 3 km wide.
LEVELS = range(2, 13, 2)
AXES = ["x", "y", "z"]


def _in_space(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(level: int) -> Column:
    """The cell of a row at a level: its position along each axis."""
    cells = 1 << level
    return F.struct(*[F.least(F.floor((F.col(a) + 1) / 2 * cells).cast("int"), F.lit(cells - 1)).alias(a) for a in AXES])


def _distance_to_cell(cell: Column, level: int, farthest: bool) -> Column:
    """Straight distance from a row's point to the nearest or the farthest corner or face of a cell."""
    width = 2.0 / (1 << level)
    squares = []
    for a in AXES:
        low = cell[a] * width - 1
        from_low, from_high = low - F.col(a), F.col(a) - (low + width)
        squares.append(F.pow(F.greatest(F.abs(from_low), F.abs(from_high)) if farthest else F.greatest(from_low, from_high, F.lit(0.0)), F.lit(2)))
    return F.sqrt(reduce(add, squares))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """Each different (lat, lon) of ``points`` with its nearest place: geonameid, name, state and distance_km.

    Distances are great circles on a sphere. Of places at most a metre farther than the nearest, the one with the smallest geonameid is
    taken. There is no largest distance; without any places there are no rows.
    """
    # Of places at the same spot, only the one that wins a tie can be the nearest.
    spots = places.where("lat IS NOT NULL AND lon IS NOT NULL").groupBy("lat", "lon").agg(F.min(F.struct("geonameid", "name", "state")).alias("place"))
    spots = cut_lineage(_in_space(spots).select(*AXES, "place"))
    near = _in_space(points.select("lat", "lon").distinct()).withColumn("cell", F.struct(*[F.lit(0).alias(a) for a in AXES]))
    above: Column = F.struct(*[F.lit(0).alias(a) for a in AXES])
    slack = TIE_KM / EARTH_RADIUS_KM
    for level in LEVELS:
        parts = spots.select(above.alias("cell"), _cell(level).alias("part")).distinct()
        found = near.join(parts, "cell").withColumns({"_least": _distance_to_cell(F.col("part"), level, False), "_most": _distance_to_cell(F.col("part"), level, True)})
        bound = F.min("_most").over(Window.partitionBy("lat", "lon"))
        near = cut_lineage(found.withColumn("_bound", bound).where(F.col("_least") <= F.col("_bound") + slack)
                           .select("lat", "lon", *AXES, F.col("part").alias("cell")))
        above = _cell(level)
    there = spots.select(above.alias("cell"), *[F.col(a).alias(f"_{a}") for a in AXES], "place")
    straight = F.sqrt(reduce(add, [F.pow(F.col(a) - F.col(f"_{a}"), 2) for a in AXES]))
    distances = near.join(there, "cell").select("lat", "lon", "place", (2 * EARTH_RADIUS_KM * F.asin(F.least(straight / 2, F.lit(1.0)))).alias("distance_km"))
    least = F.min("distance_km").over(Window.partitionBy("lat", "lon"))
    return (distances.withColumn("_least", least).where(F.col("distance_km") <= F.col("_least") + TIE_KM)
            .groupBy("lat", "lon").agg(F.min(F.struct("place.geonameid", "place.name", "place.state", "distance_km")).alias("best")).select("lat", "lon", "best.*"))


def add_nearest_place(located: DataFrame, places: DataFrame) -> DataFrame:
    """Add the nearest place to every row with ``lat`` and ``lon``; without any places its columns are null."""
    found = cut_lineage(nearest_places(located, places)).withColumnsRenamed({"lat": "_lat", "lon": "_lon"})
    return join_lookup(located, found, lambda r, p: (r["lat"] == p["_lat"]) & (r["lon"] == p["_lon"])).drop("_lat", "_lon")
