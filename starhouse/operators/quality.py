"""Integrity checks that return their violations as DataFrames.

Each check is one aggregation or anti-join over whole tables, so it scales with
the data and never pulls rows to the driver; callers decide whether a non-empty
result stops a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.lookup import lookup


def require_ids(rows: DataFrame, column: str, max_chars: int = 50) -> DataFrame:
    """``rows`` if every value of ``column`` occurs once and fits its declared length; else an error."""
    found = rows.groupBy(column).count().agg(F.max("count").alias("rows"), F.max(F.length(column)).alias("chars")).first()
    if (found["rows"] or 0) > 1:
        raise ValueError(f"{column} is not unique: a value occurs in {found['rows']} rows")
    if (found["chars"] or 0) > max_chars:
        raise ValueError(f"a {column} has {found['chars']} characters; at most {max_chars} are allowed")
    return rows


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (single or composite) occurring in more than one row, with counts.

    Rows with a NULL in the key are ignored, as a unique constraint allows them.
    """
    keys = list(keys)
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return (
        present.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name`` and ``null_count`` (one pass over ``df``)."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, null_count)")


def missing_references(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Non-NULL ``child.column`` values with no equal ``parent.parent_column``, with counts.

    The child is pre-aggregated per value before the anti-join, so a hot value
    costs one row in the shuffle, not one per occurrence.
    """
    values = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("missing_id"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    parents = parent.select(F.col(parent_column).alias("missing_id")).distinct()
    return lookup(values, parents, "missing_id", "left_anti")


def row_count(df: DataFrame, name: str) -> DataFrame:
    """``(table_name, row_count)`` of one table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )
