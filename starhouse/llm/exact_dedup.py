"""Exact duplicates, found against an index of the texts that are already known.

The index covers the distinct digests of earlier documents.  A minimal perfect
hash gives every digest its slot, which holds the whole digest and the id of the
document that stays.  A digest to look up is compared with the one in its slot byte
by byte: an equal one is a repeat of a known text, any other is new.  New texts
are grouped among themselves.

Digests are dealt to buckets by their first bytes, each with its own hash, so an index
of any size is built and searched in small independent parts.  Copies are counted
before they are dealt out, so a text that fills a third of the table is one digest there.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.perfect_hash import PerfectHash
from starhouse.llm.texts import read
from starhouse.operators.lookup import lookup
from starhouse.storage import run_folder, write_table

DIGEST_BYTES = 32
BUCKET_DIGESTS = 4_000
# Copies of one text that a single task may join; more are joined where they are.
HOT_COPIES = 100_000


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, place, digest) of every row: SHA-256 of the text with A-Z as a-z, and a number that tells equal rows apart."""
    text = F.translate(F.coalesce(docs[text_col], F.lit("")), ascii_uppercase, ascii_lowercase)
    signed = docs.select(docs[id_col].alias("id"), F.monotonically_increasing_id().alias("place"),
                         F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    return write_table(signed, run_folder(docs.sparkSession, "digests"))


def bucket(digest: Column, buckets: int) -> Column:
    return (F.conv(F.hex(F.substring(digest, 1, 6)), 16, 10).cast("bigint") % buckets).cast("int").alias("bucket")


def words(digests: pa.ChunkedArray) -> np.ndarray:
    """The digests as rows of four unsigned numbers."""
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, DIGEST_BYTES // 8)


def build_index(known: DataFrame, buckets: int) -> DataFrame:
    """(bucket, hash, digests, keep_ids): for each bucket its perfect hash, and digests and ids that stay by slot.

    ``known`` has (id, digest).  Of equal digests the largest id stays; NULL ids only stay if there are no others.
    """
    kind = known.schema["id"].dataType.simpleString()
    distinct = known.groupBy("digest").agg(F.max("id").alias("id")).select(bucket(F.col("digest"), buckets), "digest", "id")

    def build(group: pa.Table) -> pa.Table:
        keys = words(group.column("digest"))
        found = PerfectHash.of(keys)
        by_slot = np.argsort(found.places(keys))
        ids = group.column("id").combine_chunks().take(pa.array(by_slot))
        return pa.table({"bucket": group.column("bucket").slice(0, 1), "hash": pa.array([found.to_bytes()], pa.binary()),
                         "digests": pa.array([keys[by_slot].tobytes()], pa.binary()),
                         "keep_ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)})

    index = distinct.groupBy("bucket").applyInArrow(build, f"bucket int, hash binary, digests binary, keep_ids array<{kind}>")
    return write_table(index, run_folder(known.sparkSession, "digest-index"))


def search_index(digests: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """(digest, known, known_id) of distinct digests: whether the index holds them, and the id that stays there."""
    kind = index.schema["keep_ids"].dataType.elementType.simpleString()
    dealt = digests.select(bucket(F.col("digest"), buckets), "digest")

    def search(slots: pa.Table, asked: pa.Table) -> pa.Table:
        digest = asked.column("digest").combine_chunks()
        keys, place = words(asked.column("digest")), np.full(len(asked), -1)
        if len(slots) and len(asked):
            place = PerfectHash.from_bytes(slots.column("hash")[0].as_py()).places(keys)
            held = np.frombuffer(slots.column("digests")[0].as_py(), "<u8").reshape(-1, keys.shape[1])
            place[(held[place] != keys).any(axis=1)] = -1
        ids = slots.column("keep_ids").combine_chunks().flatten()
        return pa.table({"digest": digest, "known": pa.array(place >= 0),
                         "known_id": ids.take(pa.array(place, mask=place < 0))})

    return index.groupBy("bucket").cogroup(dealt.groupBy("bucket")).applyInArrow(
        search, f"digest binary, known boolean, known_id {kind}")


def find_repeats(signed: DataFrame, known: DataFrame) -> DataFrame:
    """(id, keep_id, group_size, kept, digest) for every row of ``signed``, looked up among the digests of ``known``.

    A known text stays under the id that the index names.  Of equal new texts the one with the largest id stays.
    ``group_size`` counts equal texts in ``signed``.  ``kept`` marks the row that stays, one alone even if rows
    repeat its id, and none if the text stays in ``known`` under an id that ``signed`` lacks.
    """
    groups = signed.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "place")).alias("last"))
    groups = write_table(groups, run_folder(signed.sparkSession, "digest-groups"))
    buckets = max(groups.count(), known.count()) // BUCKET_DIGESTS + 1
    found = search_index(groups, build_index(known, buckets), buckets)
    keep = groups.join(found, "digest").select(
        "digest", "group_size", F.when(F.col("known"), F.col("known_id")).otherwise(F.col("last.id")).alias("keep_id"),
        F.col("last.id").alias("last_id"), F.col("last.place").alias("last_place"))
    hot = groups.where(F.col("group_size") > HOT_COPIES).select("digest")
    rows = lookup(signed, keep, "digest", "inner", dim_is_small=False, hot=hot)
    kept = (F.col("place") == F.col("last_place")) & F.col("keep_id").eqNullSafe(F.col("last_id"))
    return rows.select("id", "keep_id", "group_size", kept.alias("kept"), "digest")


def exact_duplicates(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, digest) of every row of ``docs``, given the documents ``known`` before.

    Texts are equal if they are identical but for the case of A-Z.  NULL counts as an empty text and
    texts of any length are read whole.  Other columns are not read; either table may be empty.
    See ``find_repeats`` for ties, repeated rows and NULL ids.
    """
    return find_repeats(signatures(docs, id_col, text_col), signatures(known, id_col, text_col)).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the equal text that stays, the one with the largest id.

    Newer documents have larger ids and win, so the newer half of the id range is indexed first and
    all documents are looked up in it; texts that only older ones have are grouped among themselves.
    """
    signed = signatures(read(spark, data_dir, "documents"))
    middle = signed.agg((F.min("id") / 2 + F.max("id") / 2).alias("middle")).first()["middle"]
    found = find_repeats(signed, signed.where(F.col("id") >= F.lit(middle)))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
