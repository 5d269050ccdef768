"""Uniform shuffle of rows into shards of exact sizes, through a hypergeometric communication matrix.

A random order of all rows, cut into shards, sends some number of rows from each
source partition to each shard.  Those numbers follow a multivariate
hypergeometric law, so they can be drawn first, without any order of all rows:

1. write the rows once, each with its source partition and its place there;
2. draw the matrix of row counts, partition by shard, so that every row of the
   matrix sums to a partition's size and every column to a shard's exact size;
3. permute locally: each partition deals a random arrangement of its shard
   labels to its rows;
4. exchange, and permute again inside each shard, in blocks of bounded size.

Shard sizes differ by one row at most.  All random draws follow from the seed,
the partition and the place in the written table, so a task that runs again
after a lost executor deals the same labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.texts import packed_row, read, text_bytes, unpacked
from starhouse.storage import run_folder, write_table

SHARDS = 8
BLOCK_ROWS = 8192
PLACE_BITS = 33  # monotonically_increasing_id keeps the place in a partition in its low 33 bits


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many good ones are among ``drawn`` of ``good + bad``; numbers of any size.

    Inverts the distribution over its support, or over 12 standard deviations
    around the mean where that is less; what lies beyond is below double precision.
    """
    total = good + bad
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    mean = drawn * good / total
    spread = 12 * math.sqrt(mean * (bad / total) * (total - drawn) / max(total - 1, 1)) + 12
    low, high = max(low, math.floor(mean - spread)), min(high, math.ceil(mean + spread))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    cumulative = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1], side="right"))


def communication_matrix(counts: list[int], sizes: list[int], seed: int) -> np.ndarray:
    """Rows that go from each partition (line) to each shard (column), for a uniform shuffle."""
    rng = np.random.default_rng(seed)
    left = list(sizes)
    matrix = np.zeros((len(counts), len(sizes)), dtype=np.int64)
    for line, count in zip(matrix, counts, strict=True):
        rest = sum(left)
        for shard, size in enumerate(left):
            rest -= size
            line[shard] = draw_hypergeometric(rng, size, rest, count)
            count -= int(line[shard])
        left = [size - int(sent) for size, sent in zip(left, line, strict=True)]
    return matrix


def even_sizes(total: int, parts: int) -> list[int]:
    return [total // parts + (i < total % parts) for i in range(parts)]


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 0,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` in random order: ``shard`` from 0, and ``slot``, the place in it, gapless from 0.

    Every column is kept; earlier columns named ``shard`` or ``slot`` are
    replaced.  NULLs and repeated rows are rows like any other.  An empty table
    gives an empty result, and with fewer rows than shards some stay empty.
    The driver holds one line of ``shards`` counts for each source partition.
    """
    spark = rows.sparkSession
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    stored = write_table(rows.select(packed_row(rows), F.spark_partition_id().alias("source"), place.alias("place")),
                         run_folder(spark, "sharding"))
    counted = sorted((r["source"], r["count"]) for r in stored.groupBy("source").count().collect())
    sizes = even_sizes(sum(n for _, n in counted), shards)
    matrix = communication_matrix([n for _, n in counted], sizes, seed)
    lines = spark.sparkContext.broadcast({source: line for (source, _), line in zip(counted, matrix, strict=True)})

    @F.pandas_udf("int")
    def deal(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        held, labels = None, np.zeros(0, dtype=np.int32)
        for sources, places in parts:
            out = np.zeros(len(sources), dtype=np.int32)
            for source in sources.unique():
                if source != held:
                    line = lines.value[source]
                    labels = np.random.default_rng([seed, 1, source]).permutation(np.repeat(np.arange(len(line)), line))
                    held = source
                mine = (sources == source).to_numpy()
                out[mine] = labels[places[mine]]
            yield pd.Series(out)

    blocks = max(1, -(-max(sizes) // block_rows))
    order = F.xxhash64(F.lit(seed), "source", "place")
    dealt = stored.withColumns({"shard": deal("source", "place"), "order": order,
                                "block": F.pmod(F.xxhash64("order"), F.lit(blocks))})
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "block").orderBy("order", "source", "place")
    placed = dealt.withColumn("nth", F.row_number().over(within)).join(firsts, ["shard", "block"])
    return placed.select(*unpacked(placed, ("shard", "slot")), "shard", (F.col("first") + F.col("nth") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight randomly filled shards with equal numbers of rows, with size and checksum."""
    out = shuffle_into_shards(read(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return out.select("doc_id", (text_bytes(F.col("text")) + 1).alias("size"),
                      F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
