"""Tables stored in buckets of a key, so that a small delivery reads and rewrites only the buckets it touches.

A bucket is a partition folder.  Spark replaces the folders that new rows fall into and
leaves all others as they are.  A table keeps its number of buckets; choose it so that
a bucket holds about a million rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 32


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")


def write_buckets(df: DataFrame, path: str, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Write ``df`` at ``path``, or those buckets of the table there that ``df`` has rows of; returns the whole table."""
    dealt = df.select(*[c for c in df.columns if c != "bucket"], bucket_of(keys, buckets)).repartition(buckets, "bucket")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy("bucket").parquet(path)
    return df.sparkSession.read.parquet(path)


def touched(stored: DataFrame, incoming: DataFrame, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """The rows of a stored table in the buckets that ``incoming`` has keys of; other buckets are not read."""
    numbers = [row["bucket"] for row in incoming.select(bucket_of(keys, buckets)).distinct().collect()]
    return stored.where(F.col("bucket").isin(numbers)).drop("bucket")
