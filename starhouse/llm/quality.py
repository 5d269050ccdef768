"""Quality rules: document statistics, two fixed rules, and boosted trees fitted to labelled documents.

Statistics of whole texts are computed in Arrow batches with array operations.
The fixed rules drop very short and very repetitive texts; the trees judge the
rest.  Their score can only fall as symbols, capitals, repeated lines or
repeated phrases grow, so no odd corner of the training data can reward junk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starhouse.llm import boosted_trees
from starhouse.llm.labels import SAMPLE_ROWS, labelled_sample
from starhouse.llm.texts import encoded, read, starts_of, text_blocks, words_of

PHRASE_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_SCORE = 0.5

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
INNER_BYTES = bytes(range(0x80, 0xC0))  # of a character in UTF-8, all bytes but the first
CAPITALS = bytes(range(65, 91))
MARKS = b"!?.,;:"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# How the score may move as each feature grows: down, or freely.
CONSTRAINTS = {"symbol_share": -1, "capital_share": -1, "repeat_share": -1, "dup_lines": -1, "log_words": 0,
               "word_length": 0, "mark_share": 0}


def repeated_words(words: list[bytes], counts: np.ndarray, size: int = PHRASE_WORDS) -> np.ndarray:
    """For each text, its words inside runs of ``size`` words that occur in it twice or more.

    Runs are compared by 64-bit hashes that include the text's number.
    """
    codes = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.uint64)
    odd = np.random.default_rng(7).integers(1 << 62, 1 << 63, size + 1, dtype=np.uint64) | np.uint64(1)
    number = np.maximum(counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), number)
    first = np.arange(number.sum()) - starts_of(number)[text] + starts_of(counts)[text]
    hashes = text.astype(np.uint64) * odd[size]
    for i in range(size):
        hashes += (codes[first + i] + np.uint64(1)) * odd[i]
    order = np.argsort(hashes)
    equal = hashes[order][1:] == hashes[order][:-1]
    again = np.zeros(len(hashes), dtype=bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    inside[first[again]] += 1
    inside[first[again] + size] -= 1
    covered = starts_of(np.cumsum(inside[:-1]) > 0)[starts_of(counts)]
    return np.diff(covered)


def statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts of each text, and the features that the trees read."""
    words, n_words = words_of(texts)
    count = lambda drop: np.array([len(t) - len(t.translate(None, drop)) for t in texts], dtype=np.int64)
    lines = [[line for line in t.split(b"\n") if line and not line.isspace()] for t in texts]
    found = {
        "n_words": n_words,
        "word_chars": np.array([len(t.translate(None, SPACE + INNER_BYTES)) for t in texts], dtype=np.int64),
        "n_symbols": count(SYMBOLS),
        "n_dup_lines": np.array([len(ls) - len(set(ls)) for ls in lines], dtype=np.int64),
        "n_repeat_words": repeated_words(words, n_words),
    }
    chars = np.maximum(found["word_chars"], 1)
    return found | {
        "symbol_share": found["n_symbols"] / chars, "capital_share": count(CAPITALS) / chars,
        "repeat_share": found["n_repeat_words"] / np.maximum(n_words, 1),
        "dup_lines": found["n_dup_lines"] / np.maximum([len(ls) for ls in lines], 1),
        "log_words": np.log1p(n_words), "word_length": chars / np.maximum(n_words, 1), "mark_share": count(MARKS) / chars,
    }


def features(found: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([found[name] for name in CONSTRAINTS], axis=1).astype(np.float64)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                max_rows: int = SAMPLE_ROWS) -> boosted_trees.Trees:
    """Trees fitted to at most ``max_rows`` labelled documents (1 good, 0 bad).

    Executors compute the features, and the driver gets one short row of numbers per sampled document.
    Without labels every document scores one half.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            x = features(statistics(encoded(block)))
            yield pa.RecordBatch.from_arrays([*map(pa.array, x.T), block.column("label")], names=[*CONSTRAINTS, "label"])

    schema = ", ".join(f"{name} double" for name in CONSTRAINTS) + ", label int"
    rows = labelled_sample(docs, labels, label_col, max_rows).mapInArrow(measure, schema).toPandas()
    rows = rows.sort_values(list(rows.columns))  # the order of rows then does not alter sums
    return boosted_trees.fit(rows[list(CONSTRAINTS)].to_numpy(), rows["label"].to_numpy(), list(CONSTRAINTS.values()))


def judge_quality(docs: DataFrame, model: boosted_trees.Trees, least_score: float = LEAST_SCORE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, rule results and score of every row of ``docs``, and whether it is kept.

    Words stand between ASCII white space.  A text fails the fixed rules with fewer than 10 words
    or with over 20% of its words in repeated runs of five; NULL is an empty text and fails.
    Repeated rows each get a row; other columns are not read.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = statistics(encoded(block))
            failed = (found["n_words"] < LEAST_WORDS) | (
                100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"])
            score = 1 / (1 + np.exp(-model.margin(features(found))))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), *(pa.array(found[name]) for name in COUNTS), pa.array(failed),
                 pa.array(~failed & (score >= least_score)), pa.array(score)],
                names=["id", *COUNTS, "base_failed", "kept", "score"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, {', '.join(f'{c} bigint' for c in COUNTS)}"
    return rows.mapInArrow(judge, f"{schema}, base_failed boolean, kept boolean, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it, fitted to the labelled documents."""
    docs = read(spark, data_dir, "documents")
    return judge_quality(docs, fit_quality(docs, read(spark, data_dir, "labels")))
