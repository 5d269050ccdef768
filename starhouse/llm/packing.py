"""Best-fit packing of tokenised documents into training sequences of fixed length.

Documents become token ids with an end mark.  Only those longer than a sequence
are cut.  How often each length occurs is a table of at most as many rows as a
sequence has tokens; from it, bin completion finds fillings for all sequences
at once (``bin_completion``).  Every piece then takes its place by its rank among
the pieces of its length, which is found in parallel, part by part.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starhouse.llm.bin_completion import Packing, pack_lengths
from starhouse.llm.texts import packed_row, read, text_blocks, unpacked
from starhouse.storage import run_folder, write_table

SEQUENCE_TOKENS = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's byte-pair encoding splits text into words first, and its one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=2)
def slow_encoding(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, ranks_path: str, tokenizer_path: str) -> np.ndarray:
    """The token ids of a whole text.

    ``tiktoken`` gives up on about a million blanks in a row; ``tokenizers``, six times slower, encodes such a text.
    """
    try:
        return encoding(ranks_path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(slow_encoding(tokenizer_path).encode(text, add_special_tokens=False).ids, np.uint32)


def tokenised_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids): each document's token ids and the end mark, in pieces of up to ``capacity``.

    ``vocabulary_path`` is a rank file ``NAME.tiktoken`` with the same vocabulary as ``NAME.json`` beside it.
    All pieces of a cut document are full but the first.  ``ids`` are little-endian 32-bit numbers.
    A NULL or empty text is the end mark alone.  Repeated rows are pieces of their own; other columns are not read.
    """
    paths = vocabulary_path, vocabulary_path.removesuffix(".tiktoken") + ".json"
    for path in paths:
        docs.sparkSession.sparkContext.addFile(path)
    ranks, tokenizer = map(os.path.basename, paths)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = SparkFiles.get(ranks), SparkFiles.get(tokenizer)
        for block in text_blocks(batches):
            owner, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(block.column("text").to_pylist()):
                tokens = np.append(token_ids(text or "", *files), end_id).astype("<u4")
                first = len(tokens) % capacity or capacity
                bounds = [0, *range(first, len(tokens) + 1, capacity)]
                for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    owner.append(row)
                    piece.append(i)
                    start.append(a)
                    length.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(owner, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())], names=["id", "piece", "start", "length", "ids"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary"
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


class Slots:
    """Where the n-th piece of each length goes: sequence number and offset."""

    def __init__(self, packing: Packing) -> None:
        rows, taken, sequence = [], Counter(), 0
        for items, times in packing:
            offset = 0
            for length, each in Counter(items).items():
                rows.append((length, taken[length], each, sequence, offset))
                taken[length] += each * times
                offset += each * length
            sequence += times
        self.length, self.rank, self.each, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T

    def locate(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = lambda a, b: (a << 44) + b
        at = np.searchsorted(key(self.length, self.rank), key(length, rank), side="right") - 1
        nth, each = rank - self.rank[at], self.each[at]
        return self.sequence[at] + nth // each, self.offset[at] + nth % each * length


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` from 0 and ``offset``, the place in that sequence, gapless from 0.

    ``length_col`` has values from 1 to ``capacity``.  All columns are kept; earlier ones of the two
    new names are replaced.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    stored = write_table(
        pieces.select(packed_row(pieces), pieces[length_col].cast("bigint").alias("length"),
                      F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")),
        run_folder(spark, "packing"))
    by_part = stored.groupBy("length", "part").count()
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    slots = spark.sparkContext.broadcast(Slots(pack_lengths(counts, capacity)))

    @F.pandas_udf("struct<sequence_id: bigint, offset: bigint>")
    def locate(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), slots.value.locate(length.to_numpy(), rank.to_numpy()), strict=True)))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy("place"))
    ranked = stored.withColumn("nth", nth).join(firsts, ["length", "part"])
    placed = ranked.withColumn("at", locate("length", F.col("first") + F.col("nth") - 1))
    return placed.select(*unpacked(placed, ("sequence_id", "offset")), "at.sequence_id", "at.offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens, with a checksum of the token ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = tokenised_pieces(read(spark, data_dir, "documents"), os.path.join(folder, VOCABULARY))
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(slim)
