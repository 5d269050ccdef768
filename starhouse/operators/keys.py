"""Dense, repeatable surrogate keys.

A global ``row_number()`` runs in a single task and ``monotonically_increasing_id``
leaves gaps.  Instead the rows are range-partitioned on the ordering columns and
sorted inside each partition; the position of a row inside its partition and the
sizes of the partitions before it give its global rank.  The ranged rows are
materialised once with ``checkpoint()``, because range bounds come from a sample
and must not be recomputed differently by a second job.  Only one row per
partition (a few thousand at most) is combined with a window, and that small
table is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.storage import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dense_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key_col: str,
    start: int = 1,
    split_ties: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` numbering the rows ``start, start+1, ...`` in ``order_by`` order.

    ``order_by`` entries are column names (ascending, NULLs first) or sort
    expressions.  Equal sort keys get consecutive keys in an arbitrary order.
    With ``split_ties`` equal rows are counted first and numbered as one group, so
    a large group of equal rows is one row while it is sorted, and a hash of the
    row orders rows that only share their sort keys.  No random value takes part,
    so a task that runs again finds the same rows.  The key column comes first in
    the result.
    """
    shared_root(df.sparkSession)
    columns = df.columns
    sort_exprs = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    if split_ties:
        df = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_tie", F.xxhash64(*columns))
        sort_exprs = sort_exprs + [F.col("_tie")]
    else:
        df = df.withColumn("_copies", F.lit(1).cast("bigint"))
    ranged = (
        df.repartitionByRange(_partitions(df, num_partitions), *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn("_rowid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rowid"), _LOCAL_BITS)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.sum("_copies").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    if split_ties:
        earlier = Window.partitionBy("_part").orderBy("_rowid").rowsBetween(Window.unboundedPreceding, -1)
        first = F.coalesce(F.sum("_copies").over(earlier), F.lit(0))
        keyed = keyed.withColumn("_first", first).select(
            *columns, "_offset", F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_copies") - 1)).alias("_local"))
    else:
        keyed = keyed.withColumn("_local", F.col("_rowid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    return keyed.select((F.lit(start) + F.col("_offset") + F.col("_local")).cast("bigint").alias(key_col), *columns)


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest stored key, 0 for an empty table (a single aggregated value)."""
    row = df.agg(F.max(key_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0
