"""Find the nearest of many sites on a sphere with a grid.

Places and sites are points of the unit sphere, filed in cubes.  A site within
one cube's width of a place lies in the place's cube or one of the 26 around
it, so a match by cube finds it without a comparison of all pairs.  Places
with nothing near enough try again with cubes twice as wide.  The poles and the
date line are no special cases.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Width of the first cubes, in units of the radius: about 200 km.
FIRST_WIDTH = 1 / 32


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the surface between two positions in degrees."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cube(lat: str, lon: str, width: float) -> list[Column]:
    """The three numbers of the cube that holds a position."""
    lat, lon = F.radians(lat), F.radians(lon)
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(c / width).cast("int") for c in point]


def nearest_sites(
    places: DataFrame,
    readings: DataFrame,
    place: Sequence[str],
    site: Sequence[str],
    group: str,
    take: Sequence[str],
    keep: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """For each place and each ``group`` of ``readings``: the nearest site with a reading in that group.

    ``place`` and ``site`` name the columns that tell places and sites apart; both
    sides have ``lat`` and ``lon`` in degrees.  Returns ``place``, ``group``,
    ``distance_km``, ``site`` and ``take``; of equally near sites the first by ``site`` counts.

    A site that reports in every group ends a place's search: only nearer ones can
    beat it, so readings are looked up for these few.  Where no site is complete,
    all of them are.  ``keep`` stores the rows of a round, given its number,
    and returns them as stored; there are at most seven rounds.
    """
    n_groups = readings.select(group).distinct().count()
    sites = readings.groupBy(*site, "lat", "lon").agg((F.count_distinct(group) == n_groups).alias("__complete"))
    sites = sites.withColumnsRenamed({"lat": "__lat", "lon": "__lon"})
    pending, width, found = places.select(*place, "lat", "lon"), FIRST_WIDTH, []
    while True:
        near = sites
        for axis, number in zip("xyz", _cube("__lat", "__lon", width)):
            near = near.withColumn(f"__{axis}", F.explode(F.array(number - 1, number, number + 1)))
        cubes = dict(zip(("__x", "__y", "__z"), _cube("lat", "lon", width)))
        distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("__lat"), F.col("__lon"))
        bound = F.min(F.when(F.col("__complete"), F.col("distance_km"))).over(Window.partitionBy(*place))
        pairs = pending.withColumns(cubes).join(near, list(cubes)).select(*place, *site, distance.alias("distance_km"), "__complete")
        pairs = pairs.withColumn("__bound", bound).where("__bound is null or distance_km <= __bound").drop("__complete")
        # A complete site farther away than a cube's width may have nearer ones outside the cubes searched.
        reach = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, width / 2)) * (1 - 1e-9)
        pairs = pairs if width >= 2 else pairs.where(F.col("__bound") <= reach)
        pairs = keep(pairs.drop("__bound"), len(found))
        found.append(pairs)
        pending = pending.join(pairs.select(*place).distinct(), list(place), "left_anti")
        if width >= 2 or pending.isEmpty():
            break
        width *= 2
    candidates = reduce(DataFrame.union, found).join(readings.select(*site, group, *take), list(site))
    best = F.min(F.struct("distance_km", *site, *take)).alias("__best")
    return candidates.groupBy(*place, group).agg(best).select(*place, group, "__best.*")
