"""Toxic severity of texts by cumulative-link ordinal regression on the words and word beginnings in them.

One weighted sum of features is compared with ordered thresholds: the chance
that a text's grade exceeds k is the logistic function of sum minus threshold k.
All thresholds share the weights, so scarce severe examples profit from milder ones.

Features are how large a share of a text's words is a certain word or begins like
it.  Beginnings join the inflected and compound forms of a stem, each of which is too
rare to learn from.  Each feature counts by how clearly it differs between toxic
and other labelled texts, and the ridge penalty weighs them all together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.labels import SAMPLE_ROWS, labelled_sample
from starhouse.llm.texts import WORD_BYTES, encoded, read, text_blocks
from starhouse.storage import run_folder, write_table

GRADES = 3
LEAST_TEXTS = 5
WIDTH = 1 << 18
BEGINNINGS = range(3, 9)
STEPS = 150
RIDGE = 3e-5
BLOCK = 1 << 18
# Parts in which the driver reads the sampled texts' features.
SLICES = 16


@dataclass
class Severity:
    """``weights`` of all features; ``thresholds`` in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, texts: list[bytes]) -> np.ndarray:
        """For each text the chance that its grade exceeds 0, 1 and so on."""
        total = np.zeros(len(texts))
        for row, text in enumerate(texts):
            columns, values = text_features(text)
            total[row] = values @ self.weights[columns]
        return logistic(total[:, None] - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@lru_cache(maxsize=1 << 16)
def word_columns(word: bytes) -> tuple[int, ...]:
    """Hashed columns of a word's beginnings and, marked by a space, of the whole word."""
    letters = word.decode("utf-8", "replace")
    parts = [letters[:n].encode() for n in BEGINNINGS if n <= len(letters)]
    return tuple(crc32(part) % WIDTH for part in [*parts, word + b" "])


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(column, value) of each feature that is not zero."""
    words = text.decode("utf-8", "replace").lower().encode().translate(WORD_BYTES).split()
    columns, n = np.unique(np.fromiter(chain.from_iterable(map(word_columns, words)), np.int32), return_counts=True)
    return columns, np.log1p(100 * n / max(len(words), 1)).astype(np.float32)


def deviations(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """By how many standard deviations each feature's mean is higher in toxic texts; 0 if too few texts have it."""
    n, n_toxic = len(toxic), int(toxic.sum())
    if n_toxic in (0, n):
        return np.zeros(WIDTH)
    texts, total, squares, in_toxic = np.zeros((4, WIDTH))
    for at in range(0, len(values), BLOCK):
        column, value = columns[at:at + BLOCK], values[at:at + BLOCK].astype(float)
        texts += np.bincount(column, minlength=WIDTH)
        total += np.bincount(column, value, WIDTH)
        squares += np.bincount(column, value**2, WIDTH)
        in_toxic += np.bincount(column, value * toxic[rows[at:at + BLOCK]], WIDTH)
    variance = np.maximum(squares / n - (total / n) ** 2, 0) + 0.5 / n
    difference = in_toxic / n_toxic - (total - in_toxic) / (n - n_toxic)
    return np.where(texts >= LEAST_TEXTS, difference / np.sqrt(variance * (1 / n_toxic + 1 / (n - n_toxic))), 0)


def graded(evidence: np.ndarray, toxic: np.ndarray, grades: int) -> np.ndarray:
    """Grades from 0 for labels that only tell toxic from other: toxic texts by their evidence, in equal groups."""
    steps = np.quantile(evidence[toxic], np.arange(1, grades) / grades)
    return np.where(toxic, 1 + np.searchsorted(steps, evidence), 0)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grade: np.ndarray, width: int, grades: int,
                steps: int = 1000, rate: float = 0.1, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that make the grades most likely, by gradient steps of adapted size (Adam).

    Thresholds are the first one plus exponentials, so they stay in order.
    """
    n = len(grade)
    blocks = [slice(at, at + BLOCK) for at in range(0, len(values), BLOCK)]
    above = [(np.sum(grade > k) + 1) / (n + grades + 1) for k in range(grades)]
    first = np.array([np.log((1 - p) / p) for p in above])
    theta = np.concatenate((np.zeros(width), first[:1], np.log(np.maximum(np.diff(first), 1e-3))))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1 if n else 1):
        thresholds = np.cumsum(np.concatenate((theta[width:width + 1], np.exp(theta[width + 1:]))))
        total = sum((np.bincount(rows[b], values[b] * theta[columns[b]], n) for b in blocks), np.zeros(n))
        chance = np.concatenate((np.ones((n, 1)), logistic(total[:, None] - thresholds), np.zeros((n, 1))), axis=1)
        own = np.arange(n)
        upper, lower = chance[own, grade], chance[own, grade + 1]
        odds = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / odds, lower * (1 - lower) / odds
        by_threshold = np.bincount(grade, up, grades + 1)[1:] - np.bincount(grade, down, grades + 1)[:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        by_weight = sum((np.bincount(columns[b], values[b] * (down - up)[rows[b]], width) for b in blocks), ridge * n * theta[:width])
        slope = np.concatenate((by_weight,
                                later[:1], later[1:] * np.exp(theta[width + 1:]))) / n
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:width], np.cumsum(np.concatenate((theta[width:width + 1], np.exp(theta[width + 1:]))))


def gathered(features: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labels of all texts, and text number, column and value of each feature.

    Texts come in ``SLICES`` parts, so that the driver holds the features only once, and in a fixed
    order, as sums of floating-point numbers depend on it.
    """
    texts, size = features.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("columns")), F.lit(0))).first()
    label, rows = np.zeros(texts, np.int64), np.zeros(size // 4, np.min_scalar_type(texts))
    columns, values = np.zeros(size // 4, np.int32), np.zeros(size // 4, np.float32)
    text = at = 0
    for part in range(SLICES):
        found = features.where(F.pmod(F.xxhash64("columns"), F.lit(SLICES)) == part).select("label", "columns", "values").toArrow()
        for own in sorted(zip(*(c.to_pylist() for c in found.columns), strict=True)):
            end = at + len(own[1]) // 4
            label[text], rows[at:end] = own[0], text
            columns[at:end], values[at:end] = np.frombuffer(own[1], np.int32), np.frombuffer(own[2], np.float32)
            text, at = text + 1, end
    return label, rows, columns, values


def fit_severity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", grades: int = GRADES,
                 max_rows: int = SAMPLE_ROWS) -> Severity:
    """A severity model from at most ``max_rows`` labelled documents.

    A label above 1 anywhere means that labels are grades from 0 to ``grades`` themselves; labels of
    0 and 1 are made grades by how much in a toxic text is typical of toxic ones.  Without toxic
    labels, or with nothing else, no text is found toxic.  The driver gets the sampled texts' features only.
    """
    sample = write_table(labelled_sample(docs, labels, label_col, max_rows), run_folder(docs.sparkSession, "toxicity"))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = [text_features(t) for t in encoded(block)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c.tobytes() for c, _ in found], pa.binary()), pa.array([v.tobytes() for _, v in found], pa.binary()),
                 block.column("label")], names=["columns", "values", "label"])

    found = sample.mapInArrow(reduce, "columns binary, values binary, label int")
    label, rows, columns, values = gathered(write_table(found, run_folder(docs.sparkSession, "toxicity-features")))
    deviation = deviations(rows, columns, values, label > 0)
    if not deviation.any():
        return Severity(np.zeros(WIDTH), np.full(grades, 50.0))
    scale, sign = (np.abs(deviation) / np.abs(deviation).max()).astype(np.float32), np.sign(deviation)
    evidence = np.zeros(len(label))
    for at in range(0, len(values), BLOCK):
        block = slice(at, at + BLOCK)
        values[block] *= scale[columns[block]]
        evidence += np.bincount(rows[block], values[block] * sign[columns[block]], len(label))
    grade = np.clip(label, 0, grades) if label.max() > 1 else graded(evidence, label > 0, grades)
    weights, thresholds = fit_ordinal(rows, columns, values, grade, WIDTH, grades, STEPS, ridge=RIDGE)
    return Severity(weights * scale, thresholds)


def score_severity(docs: DataFrame, model: Severity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, severity, toxic_chance, toxic) of every row: expected grade, chance of any toxic grade, and if it is over half.

    A NULL or empty text has no features; its severity follows from the thresholds alone.
    Repeated rows each get a row; other columns are not read.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            chances = model.exceeds(encoded(block))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(chances.sum(axis=1)), pa.array(chances[:, 0]), pa.array(chances[:, 0] > 0.5)],
                names=["id", "severity", "toxic_chance", "toxic"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, severity double, toxic_chance double, toxic boolean"
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: Severity, text_col: str = "text", most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has a toxic grade with a chance of at most ``most``; whole rows pass, nothing is joined."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            yield block.filter(pa.array(model.exceeds(encoded(block, text_col))[:, 0] <= most))

    return docs.mapInArrow(keep, docs.schema)


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxic severity of every document, by a model fitted to the labelled documents."""
    docs = read(spark, data_dir, "documents")
    return score_severity(docs, fit_severity(docs, read(spark, data_dir, "labels")))
