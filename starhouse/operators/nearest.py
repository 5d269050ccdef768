"""The nearest neighbours of every place within its group, exactly, without comparing all pairs.

Places become points on the unit sphere in space, where neither the poles nor the
date line need care.  Space is cut into cubes, each level halving their sides.  A
place looks for its neighbours at a scale of its own, that of the smallest cube
around it with enough members.  The nearest of those tell how far its neighbours
can be, and only then are the cubes within that distance searched.  A member is
thus met by few others at each level, however unevenly places are spread, and of
those met only the ones within that distance are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
# The smallest cubes have sides of 24 metres; rounding distances to metres stays within the distance covered.
LEVELS = 20
_LAST = (1 << (LEVELS - 1)) - 1
_SMALLEST_SIDE_M = 2 * EARTH_RADIUS_M / (_LAST + 1)
_CELL = ["level", "x", "y", "z"]


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in whole metres."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), 2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(half)))).cast("bigint")


def _finest_cell() -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    along = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [F.least(F.floor((v + 1) / 2 * (_LAST + 1)), F.lit(_LAST)).cast("int").alias(c) for c, v in along.items()]


def _at_all_levels(cells: DataFrame) -> DataFrame:
    """Each row once for every level, with the cube that holds it there; level 0 is one cube."""
    rows = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    return rows.withColumns({c: F.expr(f"shiftright({c}, {LEVELS - 1} - level)") for c in "xyz"})


def _cubes_within_reach(reach: DataFrame) -> DataFrame:
    """Each searching place once for every cube of its level that comes within ``reach_m`` of it."""
    # A metre more, as distances are rounded.
    away = F.ceil((F.col("reach_m") + 1) / _SMALLEST_SIDE_M)
    cubes = reach.withColumn("_away", F.least(away, F.lit(_LAST)).cast("int"))
    for c in "xyz":
        low, high = f"greatest(fine_{c} - _away, 0)", f"least(fine_{c} + _away, {_LAST})"
        cubes = cubes.withColumn(c, F.explode(F.expr(f"sequence(shiftright({low}, {LEVELS - 1} - level), shiftright({high}, {LEVELS - 1} - level))")))
    return cubes


def nearest_in_group(members: DataFrame, group: str, member: str, most: int) -> DataFrame:
    """(member, rank, neighbour, distance_m): the ``most`` nearest other members that share a ``group`` with each.

    ``members`` holds distinct (``group``, ``member``, latitude, longitude).  Equal distances go by the neighbour's
    id.  Of members at one place only the first ``most`` + 1 ids can be anyone's neighbours, so only they are offered.

    All joins are merge joins: Spark does not foresee how many rows the levels add, and would broadcast them.
    """
    place = [group, "latitude", "longitude"]
    nth = F.row_number().over(Window.partitionBy(*place).orderBy(member))
    offered = members.withColumn("_nth", nth).where(F.col("_nth") <= most + 1).drop("_nth").select("*", *_finest_cell())

    # The smallest cube with enough members around each occupied finest cube.
    finest = offered.groupBy(group, "x", "y", "z").agg(F.count(F.lit(1)).alias("n"))
    fine = [F.col(c).alias(f"fine_{c}") for c in "xyz"]
    cubes = _at_all_levels(finest.select("*", *fine))
    enough = cubes.groupBy(group, *_CELL).agg(F.sum("n").alias("n")).where(F.col("n") > most).drop("n")
    scale = cubes.join(enough.hint("merge"), [group, *_CELL]).groupBy(group, *[f"fine_{c}" for c in "xyz"]).agg(F.max("level").alias("smallest"))
    scale = scale.withColumnsRenamed({f"fine_{c}": c for c in "xyz"})

    places = offered.select(*place, "x", "y", "z").distinct().join(scale.hint("merge"), [group, "x", "y", "z"], "left")
    searching = places.select(group, F.col("latitude").alias("from_lat"), F.col("longitude").alias("from_lon"), *fine,
                              F.coalesce("smallest", F.lit(0)).alias("level"))
    offers = _at_all_levels(offered.withColumnRenamed(member, "neighbour")).hint("merge")
    distance = distance_m(F.col("from_lat"), F.col("from_lon"), F.col("latitude"), F.col("longitude")).alias("distance_m")
    order = [F.col("distance_m"), F.col("neighbour")]

    # How far the nearest within a place's own cube are; one more than asked for, as a member also meets itself.
    # The join leaves the rows of a cube together, so nothing else is moved.
    own = searching.withColumns({c: F.expr(f"shiftright(fine_{c}, {LEVELS - 1} - level)") for c in "xyz"})
    searcher = own.columns
    nth = F.row_number().over(Window.partitionBy(*searcher).orderBy(*order))
    own = own.join(offers, [group, *_CELL]).select(*searcher, "neighbour", distance).withColumn("_nth", nth)
    reach = own.where(F.col("_nth") <= most + 1).groupBy(*searcher).agg(F.max("distance_m").alias("reach_m"))

    met = _cubes_within_reach(reach).join(offers, [group, *_CELL]).select(group, "from_lat", "from_lon", "reach_m", "neighbour", distance)
    nth = F.row_number().over(Window.partitionBy(group, "from_lat", "from_lon").orderBy(*order))
    close = met.where("distance_m <= reach_m").drop("reach_m").withColumn("_nth", nth).where(F.col("_nth") <= most + 1).drop("_nth")
    close = close.withColumnsRenamed({"from_lat": "latitude", "from_lon": "longitude"})
    pairs = members.join(close.hint("merge"), place).where(F.col(member) != F.col("neighbour")).select(member, "neighbour", "distance_m").distinct()
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy(member).orderBy(*order)))
    return ranked.where(F.col("rank") <= most).select(member, "rank", "neighbour", "distance_m")
