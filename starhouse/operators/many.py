"""Joins in which a key may have very many rows on the left and several on the right.

A key's rows on the left are dealt to as many parts as it takes to keep each
below a limit, and the matching rows on the right go to every part.  Keys above the
limit are few, at most rows / limit, so the list of them is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 500_000


def join_many(left: DataFrame, right: DataFrame, keys: list[str], part_rows: int = PART_ROWS) -> DataFrame:
    """Left join on equal ``keys``: a row for every match, or one with NULLs; a NULL key never matches."""
    n_parts = F.floor(F.count(F.lit(1)) / part_rows) + 1
    hot = F.broadcast(left.dropna(subset=keys).groupBy(*keys).agg(n_parts.alias("_parts")).where("_parts > 1"))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = left.join(hot, keys, "left").withColumn("_part", F.pmod(F.xxhash64(*left.columns), parts)).drop("_parts")
    spread = right.join(hot, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("_parts")
    return dealt.join(spread, [*keys, "_part"], "left").drop("_part")
