"""Key lookups against dimensions, broadcasting only what is proven small.

A fact looks up a surrogate key by natural id.  When the dimension projection
is small enough, broadcasting it avoids shuffling the fact at all and makes a
hot id harmless.  The size is checked first by counting the projection (cheap
on a written Parquet table) and, where its rows may be wide, by measuring them.

Beyond that limit the lookup splits the fact by key heat.  Keys holding more
than ``hot_key_rows`` rows are found with one partial aggregation; there can
be at most rows / ``hot_key_rows`` of them, so they and their dimension rows
are small by construction and are joined by broadcast.  Every other row takes
the shuffle join, where no key is large any more.  Rows with a NULL key never
match, so they bypass the join entirely instead of piling into one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

# Rows of a (natural id, key) projection that may be broadcast: about 40 bytes
# each, so the limit keeps a broadcast well under the default 8 GB cap and
# executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Most bytes that the texts and nested values of all those rows may have.
DEFAULT_BROADCAST_BYTES = 100_000_000
# A key with more rows than this is joined by broadcast instead of by shuffle.
DEFAULT_HOT_KEY_ROWS = 5_000_000


def small_enough(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and they are not too wide.

    One text column is taken for a short id; further texts and nested values are measured.
    """
    if df.count() > max_rows:
        return False
    nested = [f.name for f in df.schema if isinstance(f.dataType, (ArrayType, MapType, StructType))]
    texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    if not nested and len(texts) < 2:
        return True
    size = F.octet_length(F.to_json(F.struct(*texts, *nested))).cast("bigint")
    return (df.agg(F.sum(size)).first()[0] or 0) <= max_bytes


def hot_keys(df: DataFrame, keys: list[str], hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Keys of ``df`` holding more than ``hot_key_rows`` rows (at most rows / ``hot_key_rows``)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(
        F.col("_rows") > hot_key_rows
    ).select(*keys)


def _no_match(rows: DataFrame, dim: DataFrame, keys: list[str], how: str) -> DataFrame | None:
    """Rows with a NULL key, shaped as the join would return them."""
    if how in ("inner", "left_semi"):
        return None
    if how == "left_anti":
        return rows
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema.fields if f.name not in keys]
    return rows.select("*", *extra)


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    dim_is_small: bool | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` with ``dim`` on equal ``on`` columns (``how``: left, inner, left_semi, left_anti).

    ``dim`` should hold each key once, as a dimension does.  Callers that already
    know the dimension's size pass ``dim_is_small``; callers that join the same
    rows repeatedly can pass their hot keys (``hot``, from ``hot_keys``) once computed.
    """
    if dim_is_small is None:
        dim_is_small = small_enough(dim, max_broadcast_rows, max_broadcast_bytes)
    if dim_is_small:
        return df.join(F.broadcast(dim), on, how)
    keys = [on] if isinstance(on, str) else list(on)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    keyed, nulls = df.where(present), df.where(~present)
    if hot is None:
        hot = hot_keys(keyed, keys, hot_key_rows)
    hot = F.broadcast(hot)
    cold_rows = keyed.join(hot, keys, "left_anti")
    hot_rows = keyed.join(hot, keys, "left_semi")
    hot_dim = dim.join(hot, keys, "left_semi")
    out = cold_rows.join(dim.hint("merge"), on, how).unionByName(hot_rows.join(F.broadcast(hot_dim), on, how))
    missing = _no_match(nulls, dim, keys, how)
    return out.unionByName(missing) if missing is not None else out
