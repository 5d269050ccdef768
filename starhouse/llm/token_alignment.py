"""Which tokens of two tokenizers cover the same bytes, and how common each such pair of tokens is.

Both tokenizers encode the same bytes, so their tokens are aligned by byte
offsets: offsets where tokens of both end cut a text into groups, and two
tokens are linked where their bytes overlap.  No token of either reaches over a
single space between words, so texts are aligned word by word, and each
distinct word of a block of texts only once.

How many documents hold each linked pair takes a first pass over the texts.  The
distinct pairs get places by minimal perfect hashing, so counts are plain vectors
without keys, which are added up in a tree: first within branches of tasks, then
over the branches.  A second pass aligns the texts again and looks the counts up.
It reads them from files that Spark brings to every executor once, one segment of
pairs at a time, each pair checked against the stored one.  Segments hold whole
first tokens, so the most common partner of a token is known within its segment.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starhouse.llm.packing import encoding
from starhouse.llm.perfect_hash import PerfectHash
from starhouse.llm.texts import read, starts_of, text_blocks
from starhouse.llm.token_counts import counter
from starhouse.storage import run_folder, write_table

SEGMENTS = 64
BLOCK_BYTES = 8_000_000
JOINED_BYTES = 50_000
# A space that no token of either kind reaches over: U+2581 is written for spaces, so it counts as one.
WORD_ENDS = re.compile(r" (?<=[^\s▁] )(?=[^\s▁])")
BLANK = re.compile(r"[\s▁]")
# Pairs a task holds before it writes them, and bytes of looked-up segments it keeps.
HELD_PAIRS = 4_000_000
HELD_BYTES = 256_000_000
SECOND_IDS = 1 << 20  # a pair is first id * SECOND_IDS + second id
LONGS = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
PATHS = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"


@lru_cache(maxsize=2)
def byte_tokenizer(ranks_path: str, json_path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """Encodes a text without special tokens; the bytes of each id.

    ``tiktoken`` gives up on about a million blanks in a row; ``tokenizers`` encodes such a text.
    """
    fast, slow = encoding(ranks_path), Tokenizer.from_file(json_path)
    slow.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        try:
            return fast.encode_to_numpy(text, disallowed_special=()).tolist()
        except ValueError:
            return slow.encode(text, add_special_tokens=False).ids

    return encode, [fast.decode_single_token_bytes(i) for i in range(fast.n_vocab)]


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """Encodes a text; the bytes of each id."""
    model = SentencePieceProcessor(model_file=path)
    if not counter(path)[1]:
        raise ValueError(f"{path} has pieces that reach over spaces")
    piece = lambda i: bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return lambda text: model.encode(text, num_threads=1), [piece(i) for i in range(model.get_piece_size())]


def encoded_words(words: list[str], first: tuple, second: tuple) -> tuple[list[int], list[int], list[bool]]:
    """Ids of all words by both tokenizers, and whether they spell each word byte for byte; without ids if not.

    The words are encoded as one text; only if that is not spelt, its halves are tried.
    """
    if not words:
        return [], [], []
    joined = " ".join(words)
    ids, wanted = (first[0](" " + joined), second[0](joined)), b" " + joined.encode()
    if all(b"".join(map(own.__getitem__, i)) == wanted for own, i in zip((first[1], second[1]), ids, strict=True)):
        return *ids, [True] * len(words)
    if len(words) == 1:
        return [], [], [False]
    halves = encoded_words(words[:len(words) // 2], first, second), encoded_words(words[len(words) // 2:], first, second)
    return tuple(a + b for a, b in zip(*halves, strict=True))


class Alignment:
    """The tokens of some words, ``a`` and ``b`` one after the other, with each word's number of them.

    A word that the tokens of either side do not spell byte for byte has none.  Words that begin or end with a blank
    are encoded alone, as tokens of blanks could reach over the space to the next word.
    """

    def __init__(self, words: list[str], first: tuple, second: tuple) -> None:
        self.pieces, found, spelt, start = (first[1], second[1]), ([], []), [], 0
        sizes = np.array([len(w.encode()) + 1 for w in words], np.int64)
        alone = np.array([BLANK.search(w[0] + w[-1]) is not None for w in words], bool)
        for end in [*np.flatnonzero((np.diff(np.cumsum(sizes) // JOINED_BYTES) > 0) | alone[1:] | alone[:-1]) + 1, len(words)]:
            for side, ids in zip((*found, spelt), encoded_words(words[start:end], first, second), strict=True):
                side.extend(ids)
            start = end
        self.a, self.b = [np.array(ids, np.int64) for ids in found]
        self.end_a, self.end_b = [np.cumsum(np.array([len(p) for p in own], np.int64)[ids])
                                  for own, ids in zip(self.pieces, (self.a, self.b), strict=True)]
        self.start_a = np.concatenate(([0], self.end_a))[:-1]
        ends = starts_of(np.where(np.array(spelt, bool), sizes, 0))
        self.n_a, self.n_b = [np.diff(np.searchsorted(end, ends, side="right")) for end in (self.end_a, self.end_b)]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """(word number, pair) of every two tokens that share a byte."""
        first = np.searchsorted(self.end_b, self.start_a, side="right")
        number = np.searchsorted(self.end_b, self.end_a, side="left") - first + 1
        own = np.repeat(np.arange(len(self.a)), number)
        partner = np.arange(len(own)) - starts_of(number)[own] + first[own]
        return np.repeat(np.arange(len(self.n_a)), self.n_a)[own], self.a[own] * SECOND_IDS + self.b[partner]

    def groups(self) -> tuple[np.ndarray, list[str]]:
        """Number of groups of each word, and its groups written as ``a1,a2|b1;a3|b2,b3``."""
        closes_b = self.end_a[np.searchsorted(self.end_a, self.end_b)] == self.end_b if len(self.a) else np.zeros(0, bool)
        shared = self.end_b[closes_b]
        group_a, group_b = (np.searchsorted(shared, end) for end in (self.end_a, self.end_b))
        closes_a = np.isin(self.end_a, shared, assume_unique=True)
        # Tokens in written order, as places in a list of all tokens with either mark after them.
        written = np.concatenate((2 * self.a + closes_a, 2 * (self.b + len(self.pieces[0])) + closes_b))
        marks = marked_ids(*map(len, self.pieces))
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        written, ends = written[order].tolist(), starts_of(self.n_a + self.n_b).tolist()
        groups = ["".join(map(marks.__getitem__, written[x:y]))[:-1] for x, y in zip(ends, ends[1:], strict=False)]
        word_b = np.repeat(np.arange(len(self.n_b)), self.n_b)
        return np.bincount(word_b[closes_b], minlength=len(self.n_b)), groups


class Words:
    """The distinct words of a block of texts, aligned, and the number of each word of each text in ``own``."""

    def __init__(self, texts: list[str | None], first: tuple, second: tuple) -> None:
        numbers: dict[str, int] = {}
        own = [[numbers.setdefault(word, len(numbers)) for word in WORD_ENDS.split(text)] if text else [] for text in texts]
        self.found = Alignment(list(numbers), first, second)
        spelt = self.found.n_a > 0
        self.own = [words if spelt[words].all() else np.zeros(0, np.int64) for words in (np.array(w, np.int64) for w in own)]
        self.number = np.array([len(w) for w in self.own], np.int64)

    def total(self, by_word: np.ndarray) -> np.ndarray:
        """The sum of a measure over all words of each text."""
        return np.diff(starts_of(by_word[np.concatenate([*self.own, np.zeros(0, np.int64)])])[starts_of(self.number)])

    def texts_with_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every linked pair, and the number of texts that have it."""
        word, pair = self.found.links()
        distinct, pair = np.unique(pair, return_inverse=True)
        first = starts_of(np.bincount(word, minlength=len(self.found.n_a)))
        used = [np.unique(w) for w in self.own]
        words = np.concatenate([*used, np.zeros(0, np.int64)])
        n = first[words + 1] - first[words]
        at = np.repeat(first[words] - starts_of(n)[:-1], n) + np.arange(n.sum())
        text = np.repeat(np.repeat(np.arange(len(used)), [len(w) for w in used]), n)
        keys = np.sort(text * len(distinct) + pair[at])
        keys = keys[np.append(True, np.diff(keys) != 0)[:len(keys)]]
        counts = np.bincount(keys % max(len(distinct), 1), minlength=len(distinct))
        return distinct[counts > 0], counts[counts > 0]


@lru_cache(maxsize=2)
def marked_ids(n_a: int, n_b: int) -> list[str]:
    """Every id with a comma, and with the mark that ends its side of a group."""
    return [f"{i}{mark}" for n, end in ((n_a, "|"), (n_b, ";")) for i in range(n) for mark in (",", end)]


def summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, with its counts added up."""
    distinct, at = np.unique(pairs, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def segment_of(pairs: np.ndarray) -> np.ndarray:
    return pairs // SECOND_IDS % SEGMENTS


def numbers(column: pa.ChunkedArray) -> np.ndarray:
    """The 64-bit numbers of all rows of a binary column, one after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def as_binary(*arrays: np.ndarray) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def pair_counts(rows: DataFrame, tokenizers: Callable[[], tuple]) -> DataFrame:
    """(segment, pairs, counts, part): in how many texts of each task every pair is linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, held, size = tokenizers(), [], 0

        def written() -> pa.RecordBatch:
            pairs, counts = summed(*map(np.concatenate, zip(*held, strict=True)))
            segment = segment_of(pairs)
            order = np.argsort(segment, kind="stable")
            present, first = np.unique(segment[order], return_index=True)
            cut = lambda values: as_binary(*np.split(values[order], first[1:]))
            return pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), cut(pairs), cut(counts)], names=["segment", "pairs", "counts"])

        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            held.append(Words(block.column("text").to_pylist(), *both).texts_with_pairs())
            size += len(held[-1][0])
            if size > HELD_PAIRS:
                held = [summed(*map(np.concatenate, zip(*held, strict=True)))]
                size = len(held[0][0])
                if size > HELD_PAIRS // 2:
                    yield written()
                    held, size = [], 0
        if size:
            yield written()

    found = rows.mapInArrow(count, "segment int, pairs binary, counts binary")
    return write_table(found.withColumn("part", F.spark_partition_id()), run_folder(rows.sparkSession, "token-pairs"))


def hashed_pairs(parts: DataFrame, branches: int) -> DataFrame:
    """(segment, hash, pairs): a minimal perfect hash of each segment's distinct pairs, and the pairs by their place."""
    distinct = lambda group: np.unique(numbers(group.column("pairs")))

    def merge(group: pa.Table) -> pa.Table:
        return pa.table({"segment": group.column("segment").slice(0, 1), "pairs": as_binary(distinct(group))})

    def build(group: pa.Table) -> pa.Table:
        pairs = distinct(group)
        found = PerfectHash.of(pairs.view(np.uint64))
        by_place = pairs[np.argsort(found.places(pairs.view(np.uint64)))]
        return pa.table({"segment": group.column("segment").slice(0, 1), "hash": pa.array([found.to_bytes()], pa.binary()),
                         "pairs": as_binary(by_place)})

    merged = parts.select("segment", (F.col("part") % branches).alias("branch"), "pairs").groupBy("segment", "branch").applyInArrow(
        merge, "segment int, pairs binary")
    hashed = merged.groupBy("segment").applyInArrow(build, "segment int, hash binary, pairs binary")
    return write_table(hashed, run_folder(parts.sparkSession, "token-pair-hashes"))


def summed_counts(parts: DataFrame, hashes: DataFrame, branches: int) -> DataFrame:
    """``hashes`` with ``counts``, and ``best``: if no pair with the same first token has a higher count."""

    def add_up(hashed: pa.Table, group: pa.Table) -> pa.Table:
        if not len(group):
            return group.select(["segment"]).append_column("counts", pa.array([], pa.binary()))
        found, pairs = PerfectHash.from_bytes(hashed.column("hash")[0].as_py()), numbers(group.column("pairs"))
        vector = np.zeros(len(numbers(hashed.column("pairs"))), np.int64)
        np.add.at(vector, found.places(pairs.view(np.uint64)), numbers(group.column("counts")))
        return pa.table({"segment": group.column("segment").slice(0, 1), "counts": as_binary(vector)})

    def finish(hashed: pa.Table, vectors: pa.Table) -> pa.Table:
        pairs = numbers(hashed.column("pairs"))
        total = numbers(vectors.column("counts")).reshape(-1, len(pairs)).sum(axis=0)
        tokens, at = np.unique(pairs // SECOND_IDS, return_inverse=True)
        highest = np.zeros(len(tokens), np.int64)
        np.maximum.at(highest, at, total)
        return hashed.append_column("counts", as_binary(total)).append_column("best", as_binary(total == highest[at]))

    spread = hashes.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(branches - 1))))
    dealt = parts.withColumn("branch", F.col("part") % branches)
    vectors = spread.groupBy("segment", "branch").cogroup(dealt.groupBy("segment", "branch")).applyInArrow(
        add_up, "segment int, counts binary")
    done = hashes.groupBy("segment").cogroup(vectors.groupBy("segment")).applyInArrow(
        finish, "segment int, hash binary, pairs binary, counts binary, best binary")
    return write_table(done, run_folder(parts.sparkSession, "token-pair-counts"))


class PairCounts:
    """Counts read from an executor's copy of the files, by segment."""

    def __init__(self, files: dict[int, str]) -> None:
        self.files, self.held, self.bytes = files, {}, 0

    def segment(self, number: int) -> tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray]:
        if number in self.held:
            return self.held[number]
        row = pq.read_table(SparkFiles.get(self.files[number]), filters=[("segment", "=", number)], partitioning=None).to_pylist()[0]
        found = (PerfectHash.from_bytes(row["hash"]), np.frombuffer(row["pairs"], np.int64),
                 np.frombuffer(row["counts"], np.int64), np.frombuffer(row["best"], bool))
        size = sum(map(len, (row["hash"], row["pairs"], row["counts"], row["best"])))
        if self.bytes + size <= HELD_BYTES:
            self.held[number], self.bytes = found, self.bytes + size
        return found

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each pair, and whether it is its first token's highest."""
        distinct, back = np.unique(pairs, return_inverse=True)
        count, best, segment = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), bool), segment_of(distinct)
        for number in np.unique(segment).tolist():
            own = np.flatnonzero(segment == number)
            found, stored, counts, highest = self.segment(number)
            place = found.places(distinct[own].view(np.uint64))
            if (stored[place] != distinct[own]).any():
                raise ValueError("the documents changed between the two passes")
            count[own], best[own] = counts[place], highest[place]
        return count[back], best[back]


def align_tokens(docs: DataFrame, paths: tuple[str, str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row.

    ``paths``: a rank file, the same vocabulary as JSON, and a sentencepiece model.  The first encodes the text after a
    space, which the second adds by itself.  Texts that are NULL, empty, or not spelt by the tokens of both byte for byte
    have no tokens.  Repeated rows count as documents of their own; other columns are not read; an empty table
    gives an empty result.  Pairs are bounded by the two vocabularies; a task keeps ``HELD_BYTES`` of their counts.
    """
    context = docs.sparkSession.sparkContext
    for path in paths:
        context.addFile(path)
    names = [os.path.basename(path) for path in paths]

    def tokenizers() -> tuple:
        ranks, plain, model = map(SparkFiles.get, names)
        return byte_tokenizer(ranks, plain), piece_tokenizer(model)

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    parts = pair_counts(rows.select("text"), tokenizers)
    branches = max(1, int(parts.select("part").distinct().count() ** 0.5))
    counted = summed_counts(parts, hashed_pairs(parts, branches), branches)
    files = {r["segment"]: r["file"] for r in counted.select("segment", F.input_file_name().alias("file")).collect()}
    for file in set(files.values()):
        context.addFile(file)
    files = {segment: os.path.basename(file) for segment, file in files.items()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, known = tokenizers(), PairCounts(files)
        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            texts = Words(block.column("text").to_pylist(), *both)
            found = texts.found
            word, pairs = found.links()
            counts, best = known.look_up(pairs)
            n_groups, groups = found.groups()
            per_word = [found.n_a, found.n_b, n_groups, *[np.diff(starts_of(x)[starts_of(np.bincount(word, minlength=len(groups)))])
                                                          for x in (np.ones(len(pairs)), best, counts)]]
            columns = [texts.total(x) for x in per_word]
            digests = [sha256(";".join(map(groups.__getitem__, w.tolist())).encode()).hexdigest() if len(w) else "" for w in texts.own]
            yield pa.RecordBatch.from_arrays([block.column("id"), *[pa.array(c, pa.int64()) for c in columns], pa.array(digests, pa.string())],
                                             names=["id", *LONGS, "groups_sha256"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, {', '.join(f'{c} bigint' for c in LONGS)}, groups_sha256 string"
    return rows.mapInArrow(measure, schema).withColumnRenamed("id", id_col)


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of every document by the 50k byte vocabulary align with those by the 32k piece model."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(read(spark, data_dir, "documents"), tuple(os.path.join(folder, name) for name in PATHS))
