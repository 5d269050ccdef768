"""Exact phrase and proximity search of benchmark items in training documents, over a positional index.

The index is distributed by documents: each block of texts has, for every word,
the sorted list of its positions in the block, whatever the benchmark.  A phrase is
found as a search engine finds it: starting from its rarest word in the block,
the lists are shifted by each word's offset and intersected.  A proximity match
holds all words of a phrase, in any order, within a few more words.

Positions run on over a block's documents with a gap of one between them, so no
phrase runs from one document into the next.  The index is written once and
read back, so a lost executor costs a re-read; no text is shuffled.

Benchmark items are taken in groups of a bounded size, one at a time, each small enough
to go to all executors; every group is one pass over the index.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.texts import WORD_BYTES, encoded, read, starts_of, text_blocks
from starhouse.storage import run_folder, write_table

PHRASE_WORDS = 10
NEAR_WORDS = 20
GROUP_BYTES = 16_000_000
# Positions that a search holds at once, and the bits of a position beside its word's code.
PART_POSITIONS = 500_000
SHIFT = 32


def phrases(words: list[bytes], size: int = PHRASE_WORDS) -> set[tuple[bytes, ...]]:
    """All runs of ``size`` words; all words as one phrase if there are fewer, but some."""
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


@dataclass
class Wanted:
    """Phrases as rows of word codes in one table, filled up with -1, each with the ids of its items."""

    codes: dict[bytes, int]
    words: np.ndarray
    names: list[set[str]]

    @classmethod
    def of(cls, group: dict[tuple[bytes, ...], set[str]]) -> Wanted:
        codes = {w: i for i, w in enumerate(sorted({w for phrase in group for w in phrase}))}
        words = np.full((len(group), PHRASE_WORDS), -1, dtype=np.int64)
        for row, phrase in zip(words, group, strict=True):
            row[:len(phrase)] = [codes[w] for w in phrase]
        return cls(codes, words, list(group.values()))


class Postings:
    """Positions of words in a block of documents, as one sorted array of word code and position.

    ``bounds`` has the first position of each document and one past the last.
    """

    def __init__(self, codes: np.ndarray, ends: np.ndarray, positions: np.ndarray, bounds: np.ndarray, words: int) -> None:
        counts = np.diff(ends)
        order = np.argsort(codes)
        self.count = np.zeros(words, dtype=np.int64)
        self.count[codes] = counts
        self.first = starts_of(self.count)
        rows = np.repeat(ends[:-1][order] - starts_of(counts[order])[:-1], counts[order]) + np.arange(counts.sum())
        self.keys = (np.repeat(codes[order], counts[order]) << SHIFT) + positions[rows]
        self.bounds = bounds

    def any_within(self, codes: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        """Whether each word occurs from one position to another, both included."""
        at = np.searchsorted(self.keys, (codes << SHIFT) + np.maximum(firsts, 0))
        return (at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] <= (codes << SHIFT) + lasts)

    def matches(self, phrases: np.ndarray, near_words: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For parts of the table ``phrases``: row and start of each exact match, then row and document of each close one.

        Every phrase starts from the positions of its rarest word; the next
        rarest ones in turn rule out those without them near by.
        """
        length = (phrases >= 0).sum(axis=1)
        count = np.where(phrases >= 0, self.count[phrases], np.iinfo(np.int64).max)
        possible = np.flatnonzero(count.min(axis=1, initial=np.iinfo(np.int64).max) > 0)
        rarity = np.argsort(count[possible], axis=1, kind="stable")
        words = np.take_along_axis(phrases[possible], rarity, axis=1)
        number = self.count[words[:, 0]]
        part = starts_of(number)[:-1] // PART_POSITIONS
        for chosen in np.split(np.arange(len(possible)), np.flatnonzero(np.diff(part)) + 1):
            row = np.repeat(chosen, number[chosen])
            nth = np.arange(len(row)) - np.repeat(starts_of(number[chosen])[:-1], number[chosen])
            place = self.keys[self.first[words[row, 0]] + nth] & ((1 << SHIFT) - 1)
            for k in range(1, phrases.shape[1]):
                kept = (words[row, k] < 0) | self.any_within(words[row, k], place - near_words + 1, place + near_words - 1)
                row, place = row[kept], place[kept]
            start = place - rarity[row, 0]
            exact = np.ones(len(row), dtype=bool)
            for k in range(1, phrases.shape[1]):
                at = start + rarity[row, k]
                exact &= (words[row, k] < 0) | ((at >= 0) & self.any_within(words[row, k], at, at))
            document = np.searchsorted(self.bounds, place, side="right") - 1
            close = exact | (length[possible[row]] == 1)
            unsure = np.flatnonzero(~close)
            low, high = self.bounds[document[unsure]], self.bounds[document[unsure] + 1] - 1
            for before in range(near_words if len(unsure) else 0):
                first = place[unsure] - before
                every = np.ones(len(unsure), dtype=bool)
                for k in range(1, phrases.shape[1]):
                    code = words[row[unsure], k]
                    every &= (code < 0) | self.any_within(code, np.maximum(first, low), np.minimum(first + near_words - 1, high))
                close[unsure] |= every
            yield possible[row[exact]], start[exact], possible[row[close]], document[close]


def build_index(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per block of texts: its documents, and the positions of each word there.

    ``bounds`` has the first position of each document and one past the last, ``n_words`` the words of each.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        for block in text_blocks(batches):
            split = [t.translate(WORD_BYTES).split() for t in encoded(block)]
            counts = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
            numbers: dict[bytes, int] = {}
            found = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in split for w in ws), np.int32, int(counts.sum()))
            places = np.arange(len(found)) + np.repeat(np.arange(len(counts)), counts)
            positions = pa.ListArray.from_arrays(pa.array(starts_of(np.bincount(found, minlength=len(numbers))), pa.int32()),
                                                 pa.array(places[np.argsort(found, kind="stable")], pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [one(block.column("id")), one(pa.array(counts, pa.int32())), one(pa.array(starts_of(counts + 1), pa.int32())),
                 one(pa.array(list(numbers), pa.binary())), one(positions)],
                names=["ids", "n_words", "bounds", "words", "positions"])

    schema = f"ids array<{kind}>, n_words array<int>, bounds array<int>, words array<binary>, positions array<array<int>>"
    indexed = rows.mapInArrow(index, schema).withColumn("block", F.monotonically_increasing_id())
    return write_table(indexed, run_folder(docs.sparkSession, "word-index"), large_rows=True)


def search(index: DataFrame, group: dict[tuple[bytes, ...], set[str]], near_words: int) -> DataFrame:
    """One row per indexed document: merged ``spans`` of words in a phrase, and the ids of phrases found there."""
    kind = index.schema["ids"].dataType.elementType.simpleString()
    sent = index.sparkSession.sparkContext.broadcast(Wanted.of(group))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield search_block({n: batch.column(n)[row] for n in batch.schema.names}, sent.value, near_words)

    return index.mapInArrow(find, f"block bigint, nth int, doc_id {kind}, n_words bigint, "
                                  "spans array<struct<first: int, last: int>>, items array<string>, near_items array<string>")


def search_block(row: dict[str, pa.Scalar], wanted: Wanted, near_words: int) -> pa.RecordBatch:
    lists, ids = row["positions"].values, row["ids"].values
    bounds = row["bounds"].values.to_numpy().astype(np.int64)
    there = np.array([wanted.codes.get(w, -1) for w in row["words"].as_py()], dtype=np.int64)
    ends, positions = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy(zero_copy_only=False)
    if (there < 0).any():  # words of no phrase
        kept = np.repeat(there >= 0, np.diff(ends))
        positions, ends = positions[ends[0]:ends[-1]][kept], starts_of(np.diff(ends)[there >= 0])
        there = there[there >= 0]
    edges = np.zeros(int(bounds[-1]) + 1, dtype=np.int64)
    items, near = defaultdict(set), defaultdict(set)
    if len(there):
        length = (wanted.words >= 0).sum(axis=1)
        for phrase, start, close, document in Postings(there, ends, positions, bounds, len(wanted.codes)).matches(
                wanted.words, near_words):
            np.add.at(edges, start, 1)
            np.subtract.at(edges, start + length[phrase], 1)
            exact = np.searchsorted(bounds, start, side="right") - 1
            for found, rows, documents in ((items, phrase, exact), (near, close, document)):
                for i, d in np.unique(np.stack((rows, documents)), axis=1).T.tolist():
                    found[d] |= wanted.names[i]
    hit = np.diff(np.concatenate(([0], np.cumsum(edges) > 0)).astype(np.int8))
    firsts, lasts = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1) - 1
    spans = defaultdict(list)
    for document, first, last in zip((np.searchsorted(bounds, firsts, side="right") - 1).tolist(), firsts, lasts, strict=True):
        spans[document].append({"first": int(first - bounds[document]), "last": int(last - bounds[document])})
    n = len(ids)
    span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
    return pa.RecordBatch.from_arrays(
        [pa.array([row["block"].as_py()] * n, pa.int64()), pa.array(range(n), pa.int32()), ids,
         row["n_words"].values.cast(pa.int64()), pa.array([spans.get(i, []) for i in range(n)], pa.list_(span)),
         *(pa.array([sorted(found.get(i, ())) for i in range(n)], pa.list_(pa.string())) for found in (items, near))],
        names=["block", "nth", "doc_id", "n_words", "spans", "items", "near_items"])


def joined_spans(spans: Column) -> Column:
    """Spans of words with those that touch or overlap made one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        kept = F.slice(done, 1, F.size(done) - 1)
        return F.when((F.size(done) > 0) & (span["first"] <= F.try_element_at(done, F.lit(-1))["last"] + 1),
                      F.concat(kept, F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<first: int, last: int>>"), add)


def item_groups(items: DataFrame, id_col: str, text_col: str, max_bytes: int) -> Iterator[dict[tuple[bytes, ...], set[str]]]:
    """Phrases of the items with the ids of their items, a group of at most ``max_bytes`` of item text at a time; one group at least."""
    group: dict[tuple[bytes, ...], set[str]] = {}
    size = 0
    for row in items.select(items[id_col].cast("string").alias("id"), items[text_col].alias("text")).toLocalIterator():
        text = (row["text"] or "").encode()
        if size and size + len(text) > max_bytes:
            yield group
            group, size = {}, 0
        size += len(text)
        for phrase in phrases(text.translate(WORD_BYTES).split()):
            group.setdefault(phrase, set()).add(row["id"] or "")
    yield group


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", near_words: int = NEAR_WORDS,
               group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Where the ten-word phrases of ``items`` occur in ``docs``: one row per row of ``docs``.

    ``n_words`` words of the text; ``spans`` first and last word of each stretch
    covered by phrases; ``n_hit`` words in them; ``items`` ids of the items with
    an exact phrase there; ``near_items`` those with all words of a phrase
    within ``near_words`` words in any order.  Words are runs of digits, letters
    a-z in either case and all non-ASCII characters.

    A NULL text has no words, and an item without words is never found; an item
    without an id is listed as an empty text.  Repeated rows each get a row.
    Other columns are not read.
    """
    index, folder, found, more = build_index(docs, id_col, text_col), run_folder(docs.sparkSession, "phrases"), None, False
    for group in item_groups(items, item_id_col, item_text_col, group_bytes):
        if found is not None:  # only one group's phrases are held at a time
            write_table(found, folder, "append")
            more = True
        found = search(index, group, near_words)
    if more:
        found = write_table(found, folder, "append").groupBy("block", "nth").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            joined_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
            *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items")])
    covered = F.aggregate("spans", F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1).cast("bigint")
    return found.select(F.col("doc_id").alias(id_col), "n_words", covered.alias("n_hit"), "spans", "items", "near_items")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document's text repeats benchmark items, and which."""
    found = find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("bigint").alias("n_near_items"))
