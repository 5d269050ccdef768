"""Results that a later run replaces as a whole.

A result lives under a root folder, each version in a folder of its own.  A small
table beside them lists the versions, and its last entry is the current one.  An
entry is added only once its version is written completely, in one small file, so
readers see the earlier version until then and after a failed run.  Files
of earlier versions stay for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.storage import table_path

Result = TypeVar("Result")
ENTRIES = "version bigint, folder string, published_at timestamp"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """(version, folder, published_at) of every complete version; none if nothing was published yet."""
    try:
        return spark.read.schema(ENTRIES).json(table_path(root, "versions"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ENTRIES)


def current_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the current version."""
    last = versions(spark, root).agg(F.max(F.struct("version", "published_at", "folder")).alias("last")).first()["last"]
    return last["folder"] if last else None


def replace(spark: SparkSession, root: str, write: Callable[[str], Result]) -> Result:
    """Let ``write`` fill a new folder under ``root`` and make it the current version; returns what ``write`` returns."""
    folder = table_path(root, f"version-{uuid.uuid4().hex[:12]}")
    result = write(folder)
    last = versions(spark, root).agg(F.coalesce(F.max("version"), F.lit(0)).alias("last"))
    entry = last.select((F.col("last") + 1).alias("version"), F.lit(folder).alias("folder"), F.current_timestamp().alias("published_at"))
    entry.coalesce(1).write.mode("append").json(table_path(root, "versions"))
    return result
