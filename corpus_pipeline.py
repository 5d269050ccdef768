"""From raw documents to packed training sequences: the stages, in order, and a function that runs them all.

Every stage takes the documents that the stage before it kept and returns them
with the same columns; the last one returns token pieces with their places in
training sequences.  Each stage's result is written before the next one reads it.

Stages that drop documents write the rows to drop first.  Spark then knows their
size and sends a short list to where the texts are, instead of shuffling texts.
Rows are told apart by their place in the stored table, so NULL and repeated ids do no harm.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import decontamination, packing, pii, simhash, toxicity
from starhouse.llm.texts import packed_row, read
from starhouse.storage import run_folder, write_table


def numbered(docs: DataFrame) -> DataFrame:
    """(row, text) of all documents; a stored table gives its rows the same numbers each time it is read."""
    return docs.select(F.monotonically_increasing_id().alias("row"), "text")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose number is in ``dropped``."""
    rows = write_table(dropped.select("row"), run_folder(docs.sparkSession, "dropped"))
    packed = docs.select(F.monotonically_increasing_id().alias("row"), packed_row(docs).alias("packed"))
    return packed.join(rows, "row", "left_anti").select("packed.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model, fitted to the labelled ones, does not find toxic."""
    model = toxicity.fit_severity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the first in the table, of each group of near-duplicates; equal rows and rows without id are no exception."""
    found = simhash.near_duplicates(numbered(docs), id_col="row")
    return without(docs, found.where("row != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any ten-word phrase of a benchmark item."""
    found = decontamination.find_items(numbered(docs), read(spark, data_dir, "benchmark"), id_col="row")
    return without(docs, found.where("n_hit > 0"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data and their length counted anew."""
    out = pii.pseudonymise(docs).select(docs.columns)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their sequence and offset."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    return packing.pack(packing.tokenised_pieces(docs, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed token pieces."""
    folder = run_folder(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
