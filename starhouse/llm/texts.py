"""Shared pieces of the text operators: reading documents, Arrow batches of bounded size, words.

Arrow batches are bounded by rows, not bytes, so a few very long texts could
fill a worker's memory.  ``text_blocks`` cuts every batch again by text bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 4_000_000

# Bytes.translate table: A-Z become a-z, digits, a-z and all non-ASCII bytes stay, the rest is a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``max_bytes`` of text, or one longer text alone."""
    for batch in batches:
        sizes = batch.column(text).cast(pa.large_string()).cast(pa.large_binary())
        offsets = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), len(batch))
            yield batch.slice(start, end - start)
            start = end


def encoded(batch: pa.RecordBatch, text: str = "text") -> list[bytes]:
    """The texts as UTF-8 bytes, NULL as an empty text."""
    return [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]


def words_of(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Words between ASCII white space of all texts in one list, and each text's number of words."""
    split = [t.split() for t in texts]
    counts = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    return [w for ws in split for w in ws], counts


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Where each group begins when groups of these sizes follow each other, and the total at the end."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def packed_row(rows: DataFrame) -> Column:
    """All columns of ``rows`` as one column ``row``, so that their names cannot clash with a job's own."""
    return F.struct(*[rows[f"`{c.replace('`', '``')}`"] for c in rows.columns]).alias("row")


def unpacked(rows: DataFrame, replaced: tuple[str, ...] = ()) -> list[Column]:
    """The columns of ``row`` again, without those whose names a job's result takes over."""
    names = [c for c in rows.schema["row"].dataType.names if c.lower() not in replaced]
    return [F.col("row").getField(c).alias(c) for c in names]


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, none for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
