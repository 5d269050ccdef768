"""Labelled documents for fitting: a bounded sample, the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int = SAMPLE_ROWS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled ids, picked by a hash of the id.

    Rows without a label are left out; of repeated labels the highest counts.
    The picked ids are at most ``max_rows``, so they are broadcast and texts are not shuffled.
    """
    known = labels.where(labels[label_col].isNotNull() & labels[id_col].isNotNull())
    known = known.groupBy(known[id_col].alias("id")).agg(F.max(known[label_col]).alias("label"))
    picked = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.join(F.broadcast(picked), "id").select("text", F.col("label").cast("int").alias("label"))
