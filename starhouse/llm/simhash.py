"""Near-duplicate documents by SimHash: fingerprints that differ in few bits, found through shared blocks.

Each text gets a 64-bit fingerprint of its word shingles.  Cut into as many
blocks as there may be differing bits and some more, two close fingerprints
agree in all but that many blocks.  So fingerprints are joined on every choice
of that many whole blocks, and each pair found is checked bit by bit.

Equal fingerprints are one row from the start, so copies cost nothing.  Many
different fingerprints with equal blocks, as a large family of edited copies
has, are not paired with each other: each is listed under itself and every
value one bit away.  Those listed under one value, at most 65, are at most two
bits apart, and any two that are two or fewer bits apart meet under some value.
That links the same fingerprints with work in proportion to their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.texts import encoded, read, starts_of, text_blocks, words_of
from starhouse.operators.graph import connected_components
from starhouse.storage import run_folder, write_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64
BLOCKS = 4
# Fingerprints under one choice of blocks that are paired with each other; more are linked through neighbours.
PAIRED = 64


def fingerprints(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text: a bit is set if over half of the shingles' hashes have it.

    Words stand between ASCII white space, A-Z counts as a-z.  A text of fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words, counts = words_of([t.lower() for t in texts])
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    firsts = np.concatenate(([0], ends[:-1] + 1)) if len(words) else ends
    number = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    group = np.repeat(np.arange(len(texts)), number)
    first = np.arange(number.sum()) - starts_of(number)[group] + starts_of(counts)[group]
    last = first + np.minimum(counts, shingle_words)[group] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in zip(firsts[first].tolist(), ends[last].tolist(), strict=True)),
                         dtype=np.uint64, count=len(first))
    out = np.zeros(len(texts), dtype=np.uint64)
    some = number > 0
    if some.any():
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_bits = np.add.reduceat(bits, starts_of(number)[:-1][some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * set_bits > number[some][:, None], axis=1).view(">u8").ravel()
    return out


def fingerprint_rows(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """(id, fingerprint) of every row, the fingerprint as a signed long."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=1_000_000):
            found = fingerprints(encoded(block), shingle_words)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    return rows.mapInArrow(sign, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def close_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, paired: int = PAIRED) -> DataFrame:
    """(a, b) links between different fingerprints that join all those within ``max_distance`` bits.

    ``distinct`` holds each ``fingerprint`` once.  Fingerprints at most that far apart are always
    connected by links, and every link joins fingerprints at most that far apart.
    """
    width = BITS // BLOCKS
    blocks = [F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1) for i in range(BLOCKS)]
    choices = list(combinations(range(BLOCKS), BLOCKS - max_distance))
    keys = F.array(*[F.struct(F.lit(n).alias("choice"), *[blocks[b].alias(f"part{i}") for i, b in enumerate(choice)])
                     for n, choice in enumerate(choices)])
    listed = distinct.select("fingerprint", F.explode(keys).alias("key"))
    shared = listed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    together = listed.join(shared, "key")
    few = together.where(F.col("n") <= paired)
    pairs = few.select("key", F.col("fingerprint").alias("a")).join(few.select("key", F.col("fingerprint").alias("b")), "key")
    near = pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
    crowded = together.where(F.col("n") > paired).select("fingerprint").distinct()
    return near.select("a", "b").unionByName(neighbour_links(crowded, max_distance)).distinct()


def neighbour_links(crowded: DataFrame, max_distance: int) -> DataFrame:
    """Links as in ``close_links`` among fingerprints that crowd under the same blocks, without pairing them."""
    flips = [m for n in range(max_distance // 2 + 1) for m in map(sum, combinations([1 << i for i in range(BITS)], n))]
    masks = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("bigint") for m in flips])
    values = crowded.select("fingerprint", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("value"))
    groups = values.groupBy("value").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    links = groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
    return links.where("a != b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id): every row with the smallest id that a chain of close fingerprints reaches.

    Texts without words, NULL included, have fingerprint zero and are linked
    like any others.  Repeated rows each get a row; a NULL id names no component
    unless all ids of the component are NULL.  Other columns are not read.
    ``max_distance`` is 0 or 2: neighbours under a shared value are an even number of bits apart at most.
    """
    if max_distance not in (0, 2):
        raise ValueError("max_distance is 0 or 2")
    signed = write_table(fingerprint_rows(docs, shingle_words, id_col, text_col), run_folder(docs.sparkSession, "simhash"))
    distinct = signed.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    if max_distance:
        linked = connected_components(close_links(distinct.select("fingerprint")), "a", "b")
        named = distinct.join(linked.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left")
        named = named.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
        smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
        distinct = named.join(smallest, "component").select("fingerprint", F.col("component_id").alias("first_id"))
    return signed.join(distinct, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", F.col("first_id").alias("component_id"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest doc_id among its near-duplicates, itself included."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
