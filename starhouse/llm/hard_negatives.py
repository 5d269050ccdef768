"""Hard negatives: for each anchor and each vector it should match, close vectors that it should not match.

Scores are exact integer inner products.  The components of several candidates
are made non-negative by a bias and packed into separate fields of one wide
integer, so one multiplication by an anchor's component serves all of them,
and their scores are read from the fields of the sum.  The integers stay below
2^53, which a double holds exactly, so a matrix product does the work.

Candidates are dealt to tiles of bounded size.  A task holds the candidates of
one tile while all anchors pass by in blocks, so neither side is ever whole in one place.
A first pass finds each anchor's positives, the best of its own label; a second one the
best of other labels whose scores lie in the range that each positive sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.storage import run_folder, write_table

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative scores from 50% to 95% of the positive.
SHARES = 50, 95
EXACT_BITS = 53
TILE_ROWS = 250_000
BLOCK_ROWS = 2_000
LOWEST = np.iinfo(np.int64).min


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all candidates, rows of signed integers."""
    (n, width), bias_a, bias_c = candidates.shape, -int(anchors.min(initial=0)), -int(candidates.min(initial=0))
    reach = (int(anchors.max(initial=0)) + bias_a) * (int(candidates.max(initial=0)) + bias_c) * width
    bits = max(reach.bit_length(), 1)
    fields = EXACT_BITS // bits
    if not fields:  # too large for a double: integers that wrap around end at the right score if it fits 64 bits
        return anchors.astype(np.int64) @ candidates.T.astype(np.int64)
    biased, own = np.zeros((-(-n // fields) * fields, width)), anchors + float(bias_a)
    biased[:n] = candidates + float(bias_c)
    by_field = biased.reshape(fields, len(biased) // fields, width)
    wide = sum(by_field[f] * 2.0 ** (bits * f) for f in range(fields))
    total = (own @ wide.T).astype(np.int64)
    found = np.concatenate([total >> bits * f & (1 << bits) - 1 for f in range(fields)], axis=1)[:, :n]
    # (a + x)(c + y) = ac + x(c + y) + y(a + x) - xy, summed over the components
    return found - bias_a * biased[:n].sum(axis=1).astype(np.int64) - (bias_c * own.sum(axis=1).astype(np.int64) - width * bias_a * bias_c)[:, None]


class Leaders:
    """The best ``most`` candidates of each row so far: higher scores first, then smaller ids."""

    def __init__(self, rows: int, most: int) -> None:
        self.most, self.bar = most, np.full(rows, LOWEST)
        self.row, self.score, self.id = np.zeros((3, 0), np.int64)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """``scores`` and ``allowed`` have a line for each of ``rows`` and a column for each of ``ids``."""
        line, column = np.nonzero(allowed & (scores >= self.bar[rows][:, None]))
        row = np.concatenate((self.row, rows[line]))
        score, own = np.concatenate((self.score, scores[line, column])), np.concatenate((self.id, ids[column]))
        order = np.lexsort((own, -score, row))
        row = row[order]
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        keep = order[nth < self.most]
        self.bar[row[nth == self.most - 1]] = score[order[nth == self.most - 1]]
        self.row, self.score, self.id = np.concatenate((self.row, rows[line]))[keep], score[keep], own[keep]


def vector_rows(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(place, id, label, vector) of the rows that take part; ``place`` tells rows with equal ids apart."""
    found = rows.select(F.monotonically_increasing_id().alias("place"), rows[id_col].cast("bigint").alias("id"),
                        rows[label_col].cast("bigint").alias("label"), rows[vector_col].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return found.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)


def blocks(rows: DataFrame, ranges: tuple[str, ...] = ()) -> DataFrame:
    """Blocks of ``n`` rows, each column as binary numbers: integer components in ``vectors``, and the ``ranges``, arrays of equal length."""
    columns = "place", "id", "label"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                vectors = part.column("vector")
                lengths, values = vectors.value_lengths().to_numpy(), np.floor(vectors.flatten().to_numpy() * SCALE).astype(np.int64)
                filled = np.zeros((len(part), lengths.max(initial=0)), np.int64)
                filled[np.arange(filled.shape[1]) < lengths[:, None]] = values
                small = filled.astype(np.int16) if (np.abs(filled) < 1 << 15).all() else filled
                numbers = [part.column(c).to_numpy() for c in columns] + [part.column(c).flatten().to_numpy() for c in ranges]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(part)], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in (small, *numbers)],
                     pa.array([small.itemsize], pa.int32())], names=["n", "vectors", *columns, *ranges, "bytes"])

    return rows.mapInArrow(pack, f"n int, vectors binary, {', '.join(f'{c} binary' for c in (*columns, *ranges))}, bytes int")


def vectors_of(block: dict) -> np.ndarray:
    found = np.frombuffer(block["vectors"], f"i{block['bytes']}")
    return found.reshape(block["n"], len(found) // block["n"])


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both without the components that one of them lacks."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width], b[:, :width]


class Tile:
    """The candidates of one tile in blocks by label, so that one label's are next to each other."""

    def __init__(self) -> None:
        self.blocks = []

    def add(self, block: dict) -> None:
        label, ids = np.frombuffer(block["label"], np.int64), np.frombuffer(block["id"], np.int64)
        order = np.argsort(label, kind="stable")
        self.blocks.append((vectors_of(block)[order], label[order], ids[order]))

    def positives(self, anchors: dict, most: int) -> Leaders:
        """For every anchor the best of its own label but itself."""
        own, label, ids = vectors_of(anchors), np.frombuffer(anchors["label"], np.int64), np.frombuffer(anchors["id"], np.int64)
        found = Leaders(len(own), most)
        for value in np.unique(label):
            rows = np.flatnonzero(label == value)
            for vectors, labels, others in self.blocks:
                part = slice(*np.searchsorted(labels, [value, value + 1]))
                scores = packed_products(*same_width(own[rows], vectors[part]))
                found.add(rows, scores, others[part], ids[rows][:, None] != others[part])
        return found

    def negatives(self, anchors: dict, most: int, positives: int) -> Leaders:
        """For every anchor and positive, as row anchor * positives + positive, the best of other labels in range."""
        own, label = vectors_of(anchors), np.frombuffer(anchors["label"], np.int64)
        low, high = (np.frombuffer(anchors[c], np.int64).reshape(-1, positives) for c in ("low", "high"))
        found = Leaders(low.size, most)
        for vectors, labels, others in self.blocks:
            scores = packed_products(*same_width(own, vectors))
            scores[label[:, None] == labels] = LOWEST
            for nth in range(positives):
                found.add(np.arange(len(own)) * positives + nth, scores, others,
                          (scores >= low[:, nth:nth + 1]) & (scores <= high[:, nth:nth + 1]))
        return found


def best_of_tiles(tiles: DataFrame, anchors: DataFrame, n_tiles: int, most: int, positives: int = 0) -> DataFrame:
    """(place, nth, id, score): for each anchor, or anchor and positive, the best ``most`` candidates of all tiles.

    ``anchors`` are blocks; every tile sees all of them, one after the other, once it has its candidates.
    """
    spread = anchors.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))).withColumn("is_anchor", F.lit(True))
    both = tiles.withColumn("is_anchor", F.lit(False)).unionByName(spread, allowMissingColumns=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, number = Tile(), None
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1).to_pylist()[0]
                if block["tile"] != number:
                    tile, number = Tile(), block["tile"]
                if not block["is_anchor"]:
                    tile.add(block)
                    continue
                found = tile.negatives(block, most, positives) if positives else tile.positives(block, most)
                row, nth = np.divmod(found.row, max(positives, 1))
                place = np.frombuffer(block["place"], np.int64)[row]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (place, nth, found.id, found.score)], names=["place", "nth", "id", "score"])

    dealt = both.repartition(n_tiles, "tile").sortWithinPartitions("tile", "is_anchor")
    found = dealt.mapInArrow(compare, "place bigint, nth bigint, id bigint, score bigint")
    order = Window.partitionBy("place", "nth").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   shares: tuple[int, int] = SHARES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds.

    Scores are inner products of the components times 256, rounded down.  An anchor's positives are
    the rows of its label with the highest scores; a negative has another label and from ``shares[0]`` to
    ``shares[1]`` percent of the positive's score.  Of equal scores the smaller id comes first.
    Rows take no part if their id, label, vector or a component is NULL, or a component is not finite.  A row
    is no positive for its own id; rows that repeat an id take part each on their own.  If vectors
    differ in length, only components that both have count.  Other columns are not read; an
    empty table gives an empty result.
    """
    spark = rows.sparkSession
    stored = write_table(blocks(vector_rows(rows, id_col, vector_col, label_col)), run_folder(spark, "candidates"))
    size = stored.agg(F.sum("n")).first()[0] or 0
    n_tiles = max(size // TILE_ROWS + 1, 2 * spark.sparkContext.defaultParallelism)
    tiles = stored.withColumn("tile", (F.xxhash64("place") % n_tiles + n_tiles).cast("int") % n_tiles)
    anchors = write_table(vector_rows(rows.where(is_anchor), id_col, vector_col, label_col), run_folder(spark, "anchors"))
    own = write_table(best_of_tiles(tiles, blocks(anchors), n_tiles, positives), run_folder(spark, "positives"))
    # Bounds on a negative's score by rank of the positive; none for a negative score, nor for positives that an anchor lacks.
    score = F.col("score")
    some = F.when(score >= 0, F.struct(F.expr(f"({shares[0]} * score + 99) div 100").alias("low"), F.expr(f"{shares[1]} * score div 100").alias("high")))
    bounds = own.groupBy("place").agg(F.map_from_entries(F.collect_list(F.struct("rank", some))).alias("bounds"))
    side = lambda name, none: F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda n: F.coalesce(
        F.try_element_at("bounds", n)[name], F.lit(none).cast("bigint"))).alias(name)
    ranged = anchors.join(bounds, "place").select(*anchors.columns, side("low", 1), side("high", 0))
    found = best_of_tiles(tiles, blocks(ranged, ("low", "high")), n_tiles, negatives, positives)
    known = own.join(anchors.select("place", F.col("id").alias("anchor_id")), "place").select(
        "place", (F.col("rank") - 1).cast("bigint").alias("nth"), "anchor_id", F.col("id").alias("positive_id"), score.alias("positive_score"))
    return found.join(known, ["place", "nth"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", score.alias("negative_score"))
