"""The nearest listed place for complaints whose ZIP isn't listed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.text import match_key
from starweave.operators.lookups import small_side
from starweave.schemas import STATE_CODES
from starweave.sources.warehouse import scratch_folder

RADIUS_KM = 6371
#: Sides of the grid's cubes on a sphere of radius 1, one after the other (about 60 km, 600 km, all).
SIDES = (0.01, 0.1, 2.0)
_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _degrees(c: str, limit: int) -> Column:
    text = F.trim(F.col(c))
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) <= limit, value)


def with_position(df: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` in radians and the point ``x``, ``y``, ``z`` on the sphere, all NULL if the
    coordinates aren't usable numbers in range or both are zero."""
    lon, lat = _degrees("longitude", 180), _degrees("latitude", 90)
    usable = lon.isNotNull() & lat.isNotNull() & ~((lon == 0) & (lat == 0))
    placed = df.withColumns({"lon": F.when(usable, F.radians(lon)), "lat": F.when(usable, F.radians(lat))})
    return placed.withColumns({"x": F.expr("cos(lat) * cos(lon)"), "y": F.expr("cos(lat) * sin(lon)"), "z": F.expr("sin(lat)")})


def _cell(side: float, axis: str) -> Column:
    return F.floor(F.col(axis) / side)


def nearest(points: DataFrame, places: DataFrame, id_col: str) -> DataFrame:
    """For each point the nearest place: id_col, zip_code_id and distance_km.  Of equally near places the
    lowest key counts.

    Both lie in a grid of cubes around the sphere, so neither the poles nor the 180th meridian is a
    border.  A place within one side of a point lies in the cubes around the point's own.  Points with
    none so near go on to larger cubes.
    """
    spark, folder = points.sparkSession, scratch_folder(points.sparkSession, "nearest")
    found, left = [], points.select(id_col, "lon", "lat", "x", "y", "z")
    for step, side in enumerate(SIDES):
        cells = [_cell(side, a).alias(f"c{a}") for a in "xyz"]
        around = [F.explode(F.sequence(_cell(side, a) - 1, _cell(side, a) + 1)) for a in "xyz"]
        probes = left
        for a, cell in zip("xyz", around):
            probes = probes.withColumn(f"c{a}", cell)
        index = small_side(places.select("zip_code_id", F.col("lon").alias("lon2"), F.col("lat").alias("lat2"), *cells))
        angle = "2 * asin(least(1D, sqrt(pow(sin((lat2 - lat) / 2), 2) + cos(lat) * cos(lat2) * pow(sin((lon2 - lon) / 2), 2))))"
        best = F.min(F.struct(F.expr(angle).alias("angle"), "zip_code_id")).alias("best")
        near = probes.join(index, ["cx", "cy", "cz"]).groupBy(id_col).agg(best)
        # A chord is a bit shorter than its arc, so an arc up to one side is always inside.
        near.where(F.col("best.angle") <= (side if step < len(SIDES) - 1 else 4)).write.parquet(f"{folder}/{step}")
        got = spark.read.schema(near.schema).parquet(f"{folder}/{step}")
        found.append(got)
        left = left.join(got, id_col, "left_anti")
    every = reduce(DataFrame.unionByName, found)
    return every.select(id_col, "best.zip_code_id", (F.col("best.angle") * RADIUS_KM).alias("distance_km"))


def locate(feed: DataFrame, address: DataFrame, id_col: str = "feed_id") -> DataFrame:
    """The nearest listed place for each row whose ZIP and state match no listed address.

    Returns id_col, zip_code_id, zip_code, city, state and distance_km; all but the id are NULL without
    usable coordinates.
    """
    listed = address.where(F.col("zip_code_id") > len(STATE_CODES))
    known = small_side(listed.select(match_key("zip_code").alias("_z"), match_key("state").alias("_s")).distinct())
    unlisted = feed.join(known, (match_key(feed["zip_code"]) == known["_z"]) & (match_key(feed["state"]) == known["_s"]), "left_anti")
    points = with_position(unlisted.select(id_col, "longitude", "latitude"))
    found = nearest(points.where("x IS NOT NULL"), with_position(listed).where("x IS NOT NULL"), id_col)
    named = found.join(small_side(listed.select("zip_code_id", "zip_code", "city", "state")), "zip_code_id")
    return unlisted.select(id_col).join(named, id_col, "left").select(id_col, "zip_code_id", "zip_code", "city", "state", "distance_km")
