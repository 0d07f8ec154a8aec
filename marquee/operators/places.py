"""Nearest neighbours on the earth's surface, without comparing all pairs.

Places are put into cubes of a grid in space, and each place looks into the cubes around its
own.  It is done once it finds enough neighbours closer than a cube is wide; the others look
again with cubes four times as wide.  So dense regions are searched finely and remote places
still find their neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k_per_group
from marquee.session import ensure_checkpointing

EARTH_RADIUS_M = 6_371_000


def metres_between(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in whole metres of positions given in radians."""
    half = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_a - lon_b) / 2), 2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(half), F.lit(1.0)))).cast("bigint")


def _cube(width: int) -> list[Column]:
    return [F.floor(F.col(axis) / width).alias(f"cube_{axis}") for axis in "xyz"]


def nearest_neighbours(points: DataFrame, k: int, first_width: int = 16) -> DataFrame:
    """``points`` with ``near``: the ``k`` closest other points, or all if there are fewer.

    ``points`` has a unique ``id``, ``latitude`` and ``longitude`` in degrees, and a
    ``value``.  ``near`` is an array of (metres, id, value) in that order.  Points at one
    position share a search, and only those with the smallest ids can be neighbours, so a
    position with very many points costs no more than others.  ``first_width`` is the width in
    metres of the first cubes; where they hold thousands of positions, smaller ones are faster.
    """
    ensure_checkpointing(points.sparkSession)
    position, cubes = ["latitude", "longitude"], ["cube_x", "cube_y", "cube_z"]
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = (
        top_k_per_group(points, position, [F.col("id")], k + 1)
        .groupBy(*position)
        .agg(F.collect_list(F.struct("id", "value")).alias("members"))
        .select(
            *position,
            "members",
            lat.alias("lat"),
            lon.alias("lon"),
            (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M).alias("x"),
            (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M).alias("y"),
            (F.sin(lat) * EARTH_RADIUS_M).alias("z"),
        )
        .checkpoint()
    )
    others = places.select("members", F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "x", "y", "z")
    searching, found, width = places.drop("members"), None, first_width
    while True:
        around = searching.select(*position, "lat", "lon", *_cube(width))
        for cube in cubes:
            around = around.withColumn(cube, F.explode(F.sequence(F.col(cube) - 1, F.col(cube) + 1)))
        met = around.join(others.select("members", "other_lat", "other_lon", *_cube(width)), cubes)
        metres = metres_between(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
        # Whatever lies outside these cubes is at least one width away.
        close = met.select(*position, metres.alias("metres"), "members").where(F.col("metres") < width)
        each = close.select(*position, "metres", F.inline("members"))
        near = (
            top_k_per_group(each, position, [F.col("metres"), F.col("id")], k + 1)
            .groupBy(*position)
            .agg(F.sort_array(F.collect_list(F.struct("metres", "id", "value"))).alias("near"))
        )
        looked = searching.join(near, position, "left").checkpoint()
        everywhere = width > math.pi * EARTH_RADIUS_M
        done = F.lit(everywhere) | (F.coalesce(F.size("near"), F.lit(0)) > k)
        finished = looked.where(done).select(*position, "near")
        found = found.union(finished) if found else finished
        searching = looked.where(~done).drop("near")
        if everywhere or searching.isEmpty():
            break
        width *= 4
    # A point's own entry makes room for one more neighbour.
    without_itself = F.slice(F.filter("near", lambda other: other["id"] != F.col("id")), 1, k)
    return points.join(found, position).withColumn("near", without_itself)
