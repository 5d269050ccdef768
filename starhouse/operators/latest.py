"""Latest delivered version of each record.

Feeds deliver a record again when it changes and sometimes repeat it.  The
current version of a key is its row with the highest delivery number.  This is
one hash-partitioned aggregation of ``max(struct(batch_id, ...))``: partial
aggregation collapses repeats of a hot key inside each map task before the
shuffle, and the struct order makes the pick deterministic even between
differing rows of the same delivery, so reruns produce identical tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str = "batch_id",
    copies_col: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_col``.

    Ties on ``order_col`` are broken by the remaining columns, so the result does
    not depend on partitioning.  With ``copies_col`` the number of input rows of
    the key is added.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ordered = [order_col] + [c for c in others if c != order_col]
    aggs = [F.max(F.struct(*ordered)).alias("_latest")]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col("_latest." + c).alias(c) for c in df.columns]
    if copies_col:
        cols.append(F.col(copies_col))
    return grouped.select(*cols)
